"""Splits a corpus into shards of near equal bytes by a k-d tree over document metadata.

A node of the tree is split along its widest dimension (source, language or
text length) at the median weighted by bytes, until every leaf is one shard. So
a shard holds few sources and languages. Documents with equal texts stay
together unless they make up over a tenth of a shard.

Medians are found by counting: a histogram of the bytes over 4,096 ranges picks
the range that holds the median, and that range is refined in the same way.
The nodes of a level are a table that Spark joins and updates, so their number
is not bounded by the memory of the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.stored import store

# A coordinate has 60 bits: 24 for the dimension, 24 for the text's hash and 12 for
# the document's. Each histogram settles 12 bits.
_STEP_BITS = 12
_BITS = 60
_TEXT_BITS = 48
# Parts of a shard's bytes. A median is refined while its range holds more than the first. Equal
# texts go to the nearer side up to the second; up to the third they stay whole too, and other
# documents make up for them; larger groups are separated.
TOLERANCE = 0.001
NEARER_SIDE = 0.02
WHOLE_GROUP = 0.1
_NUMBERING_BUCKETS = 1_024


def _coordinates(size: Column, source: Column, lang: Column, text_hash: Column, doc_hash: Column) -> Column:
    """One 60-bit coordinate per dimension. Names have no order of their own, so their hashes serve."""
    place = lambda h, bits: F.shiftrightunsigned(h, 64 - bits)
    name = lambda column: F.xxhash64(F.coalesce(column.cast("string"), F.lit("")))
    length = F.least(F.log2(size + 1) * F.lit(2**24 / 48), F.lit(2**24 - 1)).cast("long")
    ties = F.shiftleft(place(text_hash, 24), 12) + place(doc_hash, 12)
    dimensions = (place(name(source), 24), place(name(lang), 24), length)
    return F.array(*[F.shiftleft(value, 36) + ties for value in dimensions])


def _widest_dimensions(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes that hold documents, with their widest dimension and the bytes wanted below their cut."""
    ranges = rows.join(nodes, "node").groupBy("node", "shards").agg(
        F.sum("size").alias("bytes"),
        *[f(F.col("place")[k]).alias(f"{n}{k}") for k in range(3) for n, f in (("low", F.min), ("high", F.max))],
    )
    widths = F.array(*[F.shiftright(f"high{k}", 36) - F.shiftright(f"low{k}", 36) for k in range(3)])
    wanted = F.expr("bytes * double(shards div 2) / shards")
    return ranges.select(
        "node", "shards", "bytes", (F.array_position(widths, F.array_max(widths)) - 1).cast("int").alias("dimension"),
        wanted.alias("target"), wanted.alias("wanted"), F.lit(0).cast("long").alias("prefix"), F.lit(0).alias("settled"),
        F.lit(None).cast("long").alias("held"), F.lit(None).cast("long").alias("cut"),
    )


def _refine(rows: DataFrame, nodes: DataFrame, shard_bytes: float) -> DataFrame:
    """The nodes after one more histogram for those without a cut."""
    searching = nodes.filter("cut is null").select("node", "dimension", "prefix", "settled", "wanted")
    bins = (
        rows.join(searching, "node")
        .filter(F.expr(f"shiftright(place[dimension], {_BITS} - settled)") == F.col("prefix"))
        .withColumn("bin", F.expr(f"shiftright(place[dimension], {_BITS - _STEP_BITS} - settled)"))
        .groupBy("node", "wanted", "bin")
        .agg(F.sum("size").alias("bytes"))
    )
    # At most 4,096 bins per node.
    upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin"))
    reached = bins.withColumn("upto", upto).filter("upto >= wanted").groupBy("node").agg(
        F.min_by(F.struct("bin", "bytes", "upto"), "bin").alias("at")
    )
    inside, before = F.col("at.bytes"), F.col("at.upto") - F.col("at.bytes")
    settled = F.col("settled") + _STEP_BITS
    one_text = settled == _TEXT_BITS
    # A group held back goes above the cut, so the search starts again for a cut that much higher.
    hold = one_text & F.col("held").isNull() & inside.between(NEARER_SIDE * shard_bytes, WHOLE_GROUP * shard_bytes)
    undivided = F.when(one_text, F.lit(WHOLE_GROUP)).otherwise(F.lit(TOLERANCE)) * shard_bytes
    done = (inside <= undivided) | (settled == _BITS)
    nearer = (F.col("wanted") - before >= inside / 2).cast("long")
    cut = F.call_function("shiftleft", F.col("at.bin") + nearer, F.lit(_BITS) - settled)

    def updated(name: str, held_back: Column, deeper: Column) -> Column:
        kept = F.col("at").isNull()
        return F.when(kept, F.col(name)).when(hold, held_back).otherwise(deeper).alias(name)

    return nodes.join(reached, "node", "left").select(
        "node", "shards", "bytes", "dimension", "target",
        updated("wanted", F.least(F.col("target") + inside, F.col("bytes").cast("double")), F.col("wanted") - before),
        updated("prefix", F.lit(0).cast("long"), F.col("at.bin")),
        updated("settled", F.lit(0), settled),
        updated("held", F.col("at.bin"), F.col("held")),
        updated("cut", F.lit(None).cast("long"), F.when(done, cut)),
    )


def _find_cuts(rows: DataFrame, nodes: DataFrame, shard_bytes: float) -> DataFrame:
    """The nodes with the coordinate where each is cut, and the text, if any, that goes above it whole."""
    nodes = store(_widest_dimensions(rows, nodes), "nodes")
    while not nodes.filter("cut is null").isEmpty():
        nodes = store(_refine(rows, nodes, shard_bytes), "nodes")
    return nodes


def _number(rows: DataFrame) -> DataFrame:
    """Add slot, counting the rows of each shard from 0, without bringing a shard into one task."""
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("id"), F.lit(_NUMBERING_BUCKETS)))
    counts = rows.groupBy("shard", "_bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("_bucket")) - F.col("n")
    counts = store(counts.select("shard", "_bucket", before.alias("_before")), "shard-counts")
    place = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy("id", "text_crc32"))
    rows = rows.withColumn("_place", place).join(counts, ["shard", "_bucket"])
    return rows.withColumn("slot", F.col("_before") + F.col("_place") - 1)


def assign_shards(
    docs: DataFrame,
    shards: int = 1,
    target_bytes: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
) -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot.

    There are as many shards as given, or more if they would hold more than
    target_bytes on average. size is the UTF-8 length of the text plus 1; a null text counts as
    an empty one. Slots number the rows of a shard from 0 without gaps. Null
    sources and languages count as empty names. Repeated rows are kept, each
    with its own slot. A single document larger than a shard is not cut.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = store(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.col(source_col).cast("string").alias("source"),
            F.col(lang_col).cast("string").alias("lang"),
        ),
        "sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    if target_bytes is not None:
        shards = max(math.ceil(total / target_bytes), shards)
    # Equal texts take the smallest source and language among them, so they share their coordinates.
    groups = store(
        rows.groupBy("text_hash")
        .agg(F.min("source").alias("_source"), F.min("lang").alias("_lang"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n"),
        "equal-texts",
    )
    grouped = F.col("_repeated").isNotNull()
    source = F.when(grouped, F.col("_source")).otherwise(F.col("source"))
    lang = F.when(grouped, F.col("_lang")).otherwise(F.col("lang"))
    doc_hash = F.xxhash64("id", F.lit("shard"))
    rows = rows.join(groups.withColumn("_repeated", F.lit(True)), "text_hash", "left").select(
        "id", "size", "text_crc32", _coordinates(F.col("size"), source, lang, F.col("text_hash"), doc_hash).alias("place"),
        F.lit(0).alias("node"),
    )
    rows, largest = store(rows, "places"), shards
    nodes = docs.sparkSession.range(1).select(F.lit(0).alias("node"), F.lit(shards).alias("shards"))
    while largest > 1:
        cuts = _find_cuts(rows, nodes.filter("shards > 1"), total / shards)
        above = F.expr(f"place[dimension] >= cut or shiftright(place[dimension], {_BITS - _TEXT_BITS}) = held")
        node = F.when(above, F.expr("node + int(shards div 2)")).otherwise(F.col("node"))
        # Spark broadcasts the table of nodes only while it is small.
        rows = store(rows.join(cuts, "node", "left").select("id", "size", "text_crc32", "place", node.alias("node")), "places")
        lower = F.struct("node", F.expr("int(shards div 2)").alias("shards"))
        upper = F.struct(F.expr("int(node + shards div 2)").alias("node"), F.expr("int(shards - shards div 2)").alias("shards"))
        nodes, largest = cuts.select(F.inline(F.array(lower, upper))), math.ceil(largest / 2)
    numbered = _number(rows.select("id", "size", "text_crc32", F.col("node").alias("shard")))
    return numbered.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")
