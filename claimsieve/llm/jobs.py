"""One job per published corpus query, over a folder of stored tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm import (
    byte_pairs,
    decontamination,
    language,
    licenses,
    linear_text_model,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    sharding,
    site_quality,
    source_divergence,
    warc,
)
from claimsieve.llm.stored import store
from claimsieve.plans.workspace import shared_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def good_share(labels: DataFrame) -> float:
    """The smoothed share of labelled documents that are good."""
    row = labels.filter("quality in (0, 1)").agg(F.sum("quality"), F.count("*")).first()
    return ((row[0] or 0) + 1) / (row[1] + 2)


def check_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts, classifier probability and verdict for every document."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = linear_text_model.train(docs, labels)
    return quality_rules.apply_quality_rules(docs.select("doc_id", "text"), model).drop("text")


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality from its text and its site, and whether to keep it."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = linear_text_model.train(docs, labels)
    return site_quality.judge_documents(docs, model, good_share(labels)).drop("text", "n_chars")


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates.link_near_duplicates(read_table(spark, tables_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document and benchmark item that it repeats, also with some words replaced."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return decontamination.find_benchmark_overlaps(docs, benchmark)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    model = language.train(docs.filter(~held_out))
    return language.identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return personal_data.summarize_spans(personal_data.find_personal_data(docs).drop("text"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return licenses.summarize_licenses(licenses.scan_licenses(docs).drop("text"))


def with_label_weight(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add _weight: 1 for documents labelled good, 0.25 for poor ones and 0.75 for the others."""
    known = labels.groupBy("doc_id").agg((F.avg("quality") * 0.75 + 0.25).alias("_weight"))
    return docs.join(known, "doc_id", "left").withColumn("_weight", F.coalesce("_weight", F.lit(0.75)))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, for one and a half times the corpus."""
    size, text = mixing.count_words(F.col("text")).alias("size"), F.xxhash64("text").alias("_text")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", size, text)
    weighted = with_label_weight(docs, read_table(spark, tables_dir, "labels"))
    drawn = store(mixing.with_draws(weighted, F.col("size"), F.col("_weight"), F.col("_text")).drop("_text"), "mix-draws")
    mixed = mixing.count_uses(drawn, mixing.plan_mix(drawn))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("uses")).alias("taken"))


def assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, with each document's shard and place in it."""
    shards = sharding.assign_shards(read_table(spark, tables_dir, "documents"), shards=8)
    return shards.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list the records as read back from the files.

    Damaged byte ranges are logged in a table beside the archives.
    """
    path = f"{shared_root(spark)}/claimsieve/archives/{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, "^urn:page:(.+)$", 1).cast("long")
    return warc.salvage_archives(spark, path, f"{path}-quarantine", with_payload=False).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )


def audit_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their words: from each other, and by their most typical terms."""
    return source_divergence.audit_source_divergence(read_table(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them.

    The vocabulary lies in tokenizer_dir, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokens = byte_pairs.read_vocabulary(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", byte_pairs.encode_texts(F.col("text"), tokens).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode_ids(F.col("ids"), tokens), 256).alias("decoded_sha256"),
    )
