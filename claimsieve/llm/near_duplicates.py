"""Near-duplicate texts: a similarity join on word n-grams, found by MinHash banding.

Two texts are linked when the Jaccard similarity of their sets of five-word
n-grams is 0.8 or more. Texts with equal sets are collapsed first. Each
remaining set gets bands of MinHash values; sets that agree in any band share a
bucket. The first set in a bucket, by the ids of its texts, is its leader, and all sets that share a
leader are compared on their full n-gram sets, so every pair that shares a
bucket is verified. Pairs are counted where they are found and never written
out, so a group of thousands of near copies costs rows in proportion to its size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from claimsieve.llm.components import connected_components
from claimsieve.llm.stored import store
from claimsieve.llm.textarrays import find_words, mix, ngram_hashes, text_chunks, within_row

WORDS = 5
SIMILARITY = 0.8
# Chance that a pair right at the threshold shares a bucket; closer pairs come nearer to 1.
RECALL = 0.999
MAX_HASHES = 128
# Sets compared in one call: at most about so many sets and n-grams, for bounded memory.
BLOCK_SETS = 1_500
BLOCK_NGRAMS = 1 << 20
_VOCABULARY_CHUNK = 4_096
_SALT = np.uint64(0x9FB21C651E98DF25)


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that reach the recall within max_hashes values.

    Longer bands let fewer dissimilar pairs meet.
    """
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= max_hashes:
            best = (bands, rows)
    return best


def _row_ngrams(text: pa.Array):
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram of all its words."""
    for chunk in text_chunks(text):
        words = find_words(chunk)
        grams = ngram_hashes(words.hashes, WORDS)
        keep = within_row(words.row_first, WORDS, len(grams))
        for first, last in zip(words.row_first[:-1], words.row_first[1:]):
            if last - first >= WORDS:
                yield np.unique(grams[first:last][keep[first:last]])
            else:
                yield ngram_hashes(words.hashes[first:last], max(int(last - first), 1))


def _signature_udf(bands: int, rows: int):
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64) * _SALT)
    factors = (factors >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    @arrow_udf("n int, set_a long, set_b long, bands array<long>")
    def signature(text: pa.Array) -> pa.Array:
        counts, first, second, hashes = [], [], [], []
        for grams in _row_ngrams(text):
            counts.append(len(grams))
            first.append(grams.sum(dtype=np.uint64))
            second.append(mix(grams ^ _SALT).sum(dtype=np.uint64))
            if not len(grams):
                hashes.append(np.zeros(bands, np.uint64))
                continue
            low = (grams >> np.uint64(16)).astype(np.uint32)
            smallest = np.array([(low * factor).min() for factor in factors], np.uint64).reshape(bands, rows)
            band = np.arange(bands, dtype=np.uint64)
            for k in range(rows):
                band = mix(band * _SALT + smallest[:, k])
            hashes.append(band)
        flat = np.concatenate(hashes or [np.zeros(0, np.uint64)]).view(np.int64)
        offsets = np.arange(len(counts) + 1, dtype=np.int32) * bands
        return pa.StructArray.from_arrays(
            [
                pa.array(counts, pa.int32()),
                pa.array(np.array(first, np.uint64).view(np.int64)),
                pa.array(np.array(second, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
            ],
            ["n", "set_a", "set_b", "bands"],
        )

    return signature


@arrow_udf(BinaryType())
def _ngram_set(text: pa.Array) -> pa.Array:
    return pa.array([grams.tobytes() for grams in _row_ngrams(text)], pa.binary())


def _incidence(grams: list[np.ndarray]):
    """Zero-one matrices, a part of the vocabulary each, of the n-grams that two or more sets hold."""
    rows = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    _, column, times = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    rows, column = rows[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _VOCABULARY_CHUNK):
        a, b = np.searchsorted(column, [start, start + _VOCABULARY_CHUNK])
        matrix = np.zeros((len(grams), int(column[b - 1]) - start + 1), np.float32)
        matrix[rows[a:b], column[a:b] - start] = 1
        yield matrix


def _smallest_connected(linked: np.ndarray, left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each position, the smallest position connected to it by the links between left and right."""
    label = np.arange(size)
    while True:
        to_left = np.where(linked, label[right][None, :], size).min(axis=1, initial=size)
        to_right = np.where(linked, label[left][:, None], size).min(axis=0, initial=size)
        new = label.copy()
        np.minimum.at(new, left, to_left)
        np.minimum.at(new, right, to_right)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare_udf(similarity: float):
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Count the links of each set within a leader's group, or between two blocks of it."""
        leader, block_a, block_b = (value.as_py() for value in key)
        numbers, first = np.unique(table["number"].to_numpy(), return_index=True)  # in order, repeated rows once
        grams = [np.frombuffer(value.as_py(), np.uint64) for value in table["ngrams"].take(pa.array(first))]
        blocks, copies = table["block"].to_numpy()[first], table["copies"].to_numpy()[first]
        left, right = np.flatnonzero(blocks == block_a), np.flatnonzero(blocks == block_b)
        common = np.zeros((len(left), len(right)), np.float32)
        for matrix in _incidence(grams):
            common += matrix[left] @ matrix[right].T
        sizes = np.array([len(g) for g in grams], np.float32)
        union = sizes[left][:, None] + sizes[right][None, :] - common
        linked = common >= np.float32(similarity) * union - 1e-3
        linked &= left[:, None] != right[None, :]
        label = _smallest_connected(linked, left, right, len(numbers))
        # A pair that also meets under a smaller leader is counted there.
        others = [np.array([x for x in value.as_py() if x < leader], np.int64) for value in table["leaders"].take(pa.array(first))]
        for matrix in _incidence(others):
            linked &= (matrix[left] @ matrix[right].T) == 0
        links = np.zeros(len(numbers), np.int64)
        links[left] += linked @ copies[right]
        if block_a != block_b:
            links[right] += copies[left] @ linked
        return pa.table({"number": numbers, "links": links, "connected": numbers[label]})

    return compare


def _row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Tells rows apart by id and text, so ids may repeat or be null; only rows that agree in both share a key."""
    return F.xxhash64(docs[f"`{id_col}`"], docs[f"`{text_col}`"])


def _link_rows(docs: DataFrame, id_col: str, text_col: str, similarity: float, recall: float) -> DataFrame:
    """One row per document: id, row (its key), n, copy_of, copies, links, class_id and class_row.

    class_row is the key of the row that stands for the class. All but id, row
    and n mean nothing for texts without a word, where n is 0.
    """
    bands, rows = choose_bands(similarity, recall)
    signature = _signature_udf(bands, rows)
    keyed = docs.select(F.col(f"`{id_col}`").alias("id"), _row_key(docs, id_col, text_col).alias("row"), F.col(f"`{text_col}`").alias("text"))
    signed = store(keyed.select("id", "row", signature("text").alias("s")).select("id", "row", "s.*"), "signatures")
    # Sets are numbered in the order of their smallest ids, null last, so a smaller number never has a larger id.
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    sets = store(
        signed.filter("n > 0")
        .groupBy("set_a", "set_b")
        .agg(first, F.count("*").alias("copies"), F.min("n").alias("n"), F.min("bands").alias("bands"))
        .orderBy("first", "set_a", "set_b")
        .select(F.monotonically_increasing_id().alias("number"), "set_a", "set_b", "first.id", "first.row", "copies", "n", "bands"),
        "ngram-sets",
    )
    in_band = sets.select("number", "n", F.posexplode("bands").alias("band", "bucket"))
    leaders = store(
        in_band.groupBy("band", "bucket").agg(F.min("number").alias("leader"), F.count("*").alias("members")).filter("members > 1"),
        "leaders",
    )
    members = store(in_band.join(leaders, ["band", "bucket"]).select("leader", "number", "n").distinct(), "members")
    weight = F.greatest(F.sum("n") / F.lit(BLOCK_NGRAMS), F.count("*") / F.lit(BLOCK_SETS))
    blocks = members.groupBy("leader").agg(F.ceil(weight).cast("int").alias("blocks"))
    in_groups = (
        members.join(blocks, "leader")
        .groupBy("number")
        .agg(F.collect_list(F.struct("leader", "blocks")).alias("groups"))  # at most one per band
        .withColumn("leaders", F.col("groups.leader"))
        .join(sets.select("number", "row", "copies"), "number")
    )
    texts = keyed.select("row", "text")
    if not signed.groupBy("row").count().filter("count > 1").isEmpty():
        texts = texts.dropDuplicates(["row"])  # sorts all texts, so it is left out where no row repeats
    # The candidates grow with the corpus, so the join is a shuffle join at every size.
    candidates = texts.join(store(in_groups, "groups").hint("merge"), "row")
    compared = (
        candidates.withColumn("ngrams", _ngram_set("text"))
        .select("number", "copies", "leaders", "ngrams", F.explode("groups").alias("g"))
        .withColumn("block", F.pmod(F.xxhash64("number"), F.col("g.blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("g.blocks") - 1)))
        .withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other"), "leader": F.col("g.leader")})
        .select("leader", "a", "b", "number", "copies", "leaders", "ngrams", "block")
        .groupBy("leader", "a", "b")
        .applyInArrow(_compare_udf(similarity), "number long, links long, connected long")
    )
    compared = store(compared.filter("links > 0 or connected != number"), "links-found")
    classes = connected_components(compared.select(F.col("number").alias("a"), F.col("connected").alias("b")))
    smallest = sets.select(F.col("number").alias("component"), F.col("id").alias("class_id"), F.col("row").alias("class_row"))
    classes = classes.join(smallest, "component").select(F.col("node").alias("number"), "component", "class_id", "class_row")
    links = compared.groupBy("number").agg(F.sum("links").alias("links"))
    own = F.col("component").isNull()
    result = store(
        sets.join(links, "number", "left")
        .join(classes, "number", "left")
        .select(
            "set_a",
            "set_b",
            F.col("id").alias("copy_of"),
            "copies",
            F.coalesce("links", F.lit(0)).alias("links"),
            F.when(own, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
            F.when(own, F.col("row")).otherwise(F.col("class_row")).alias("class_row"),
        ),
        "classes",
    )
    return signed.drop("bands").join(result, ["set_a", "set_b"], "left").drop("set_a", "set_b")


def link_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """One row per document: its id, class_id, copy_of and n_links.

    class_id is the smallest id among the documents connected to it by links;
    copy_of the smallest id with the same set of n-grams; n_links the number of
    other documents it is linked to, copies included. Words are runs of
    characters other than ASCII white space. A text of fewer than five words
    counts as one n-gram. Null texts and texts without a word have no links and
    are classes of their own. Ids must be integers. They may repeat or be null:
    every row is compared by its own text. class_id and copy_of are null where
    all ids they are chosen from are null.
    """
    linked = _link_rows(docs, id_col, text_col, similarity, recall)
    real = F.col("n") > 0
    return linked.select(
        F.col("id").alias(id_col),
        F.when(real, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
        F.when(real, F.col("copy_of")).otherwise(F.col("id")).alias("copy_of"),
        F.when(real, F.col("links") + F.col("copies") - 1).otherwise(0).cast("long").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id, with its columns unchanged.

    Only texts decide what is a copy: ids may repeat or be null. Documents
    without a word all stay.
    """
    linked = _link_rows(docs, id_col, text_col, similarity, recall).filter("n > 0")
    rows = linked.groupBy("row").agg(F.first(F.col("row") != F.col("class_row")).alias("copy"), F.count("*").alias("times"))
    rows = store(rows.filter("copy or times > 1"), "near-copies")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    keyed = docs.select(_row_key(docs, id_col, text_col).alias("row"), whole)
    # The rows to drop grow with the corpus, so the joins are shuffle joins at every size.
    kept = keyed.join(rows.select("row").hint("merge"), "row", "left_anti")
    repeated = rows.filter("not copy").select("row")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated.hint("merge"), "row", "left_semi").dropDuplicates(["row"]))
    return kept.select("doc.*")
