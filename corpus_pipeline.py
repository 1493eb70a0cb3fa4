"""Turns a raw document table into sharded training data.

Run ``run(spark, tables_dir)`` over a folder with the tables documents, labels
and benchmark. Each stage takes the documents that the one before it kept:

1. quality: drops documents of poor quality, judged by their text and their site;
2. near duplicates: keeps one document of each group of near copies;
3. benchmark leaks: drops documents that contain benchmark items;
4. mixing: repeats or drops documents until each source has its target share;
5. sharding: deals the result into shards of near equal bytes.

The result holds whole documents in one folder per shard, in the order of their
slots, so a trainer can read the folder ``shard=5`` alone. Documents may carry further columns of any name; all stages but the last return
them unchanged. An empty table passes through as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm import decontamination, linear_text_model, mixing, near_duplicates, sharding, site_quality
from claimsieve.llm.jobs import good_share, read_table, with_label_weight
from claimsieve.llm.stored import store

# Shards of a small corpus are smaller than this, so that this many readers can share it.
SHARD_BYTES = 128 << 20
READERS = 8


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns a stage works on, and the whole row beside them, safe from clashing names."""
    return docs.select(*columns, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read_table(spark, tables_dir, "labels")
    model = linear_text_model.train(docs, labels)
    judged = site_quality.judge_documents(_packed(docs, "text", "source", "lang"), model, good_share(labels))
    return judged.filter("kept").select("_row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark items."""
    return decontamination.remove_leaked_documents(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat each document as often as the mix of sources takes it."""
    words, text = mixing.count_words(F.col("text")).alias("_words"), F.xxhash64("text").alias("_text")
    packed = _packed(docs, "doc_id", "source", "text").select("doc_id", "source", "_row", words, text)
    weighted = with_label_weight(packed, read_table(spark, tables_dir, "labels"))
    drawn = mixing.with_draws(weighted, F.col("_words"), F.col("_weight"), F.col("_text"))
    plan = mixing.plan_mix(store(drawn.select("_source", "size", "_draw"), "mix-draws"))
    uses = mixing.count_uses(drawn, plan).select("_row", F.explode(F.expr("array_repeat(1, int(uses))")).alias("_use"))
    return uses.select("_row.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with size, text_crc32, shard and slot; columns of these names are replaced."""
    # The mix repeats documents, so each row gets a number of its own, which storing it fixes.
    numbered = docs.drop("size", "text_crc32", "shard", "slot").withColumn("_row", F.monotonically_increasing_id())
    numbered = store(numbered, "numbered-documents")
    places = sharding.assign_shards(numbered, shards=READERS, target_bytes=SHARD_BYTES, id_col="_row")
    # Both sides grow with the corpus, so the join is a shuffle join at every size.
    return numbered.join(places.hint("merge"), "_row").drop("_row")


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    name, stage = STAGES[-1]
    shards = stage(spark, docs, tables_dir).repartition("shard").sortWithinPartitions("shard", "slot")
    return store(shards, name, partition_by=["shard"])
