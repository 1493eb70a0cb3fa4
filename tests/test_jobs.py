"""Jobs that write tables or run streams: reruns, restarts and round trips."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from claimsieve.operators import frequency_rule, provider_rule, scoring
from claimsieve.plans import stored
from claimsieve.schema import CLAIM_COLUMNS, CLAIMS_SCHEMA, SCORED_SCHEMA
from claimsieve.sources.tables import read_claims
from claimsieve.streaming import aggregates, bursts, fences
from claimsieve.streaming.sources import read_batches, stream_parquet
from tests.support import assert_same_rows, tables_dir


def rows_of(df):
    return sorted(
        (tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()),
        key=repr,
    )


def test_exported_csv_files_stay_small(spark, scratch_dir):
    claim = read_claims(spark, tables_dir("sf0.001")).limit(1)
    claims = claim.join(spark.range(0, 1_000_001, 1, 1))
    back = stored.export_claims_csv(spark, claims, f"{scratch_dir}/many")
    rows = back.groupBy(F.input_file_name()).count()
    assert sorted(r["count"] for r in rows.collect()) == [1, 500_000, 500_000]


def test_materialized_scores_are_replaced_on_rerun(spark, scratch_dir):
    claims = read_claims(spark, tables_dir("sf0.001"))
    target = os.path.join(scratch_dir, "scored")
    first = rows_of(stored.materialize_scored_claims(spark, claims, target))
    second = stored.materialize_scored_claims(spark, claims, target)
    assert second.schema == SCORED_SCHEMA
    assert rows_of(second) == rows_of(scoring.score_claims(claims)) == first


def split_into_arrivals(df, folder, parts):
    """Write df as `parts` Parquet files, one per arrival, returning their paths in order."""
    staged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"arrival_{p:03d}")
        staged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def arrive(paths, inbox, upto):
    """Move the first `upto` staged files into the inbox folder the stream reads."""
    os.makedirs(inbox, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.replace(os.path.join(path, name), os.path.join(inbox, f"{i:03d}-{name}"))


def test_streams_resume_after_restart(spark, scratch_dir):
    claims = read_claims(spark, tables_dir("odd"))
    staged = split_into_arrivals(claims, os.path.join(scratch_dir, "staged"), 6)
    inbox = os.path.join(scratch_dir, "inbox")
    ck = os.path.join(scratch_dir, "ck")
    out = os.path.join(scratch_dir, "out")

    def run_all():
        results = {}
        stream = stream_parquet(spark, inbox, CLAIMS_SCHEMA, max_files_per_trigger=2)
        results["employer"] = aggregates.run_employer_running_totals(
            spark, stream, f"{out}/employer", f"{ck}/employer")
        stream = stream_parquet(spark, inbox, CLAIMS_SCHEMA, max_files_per_trigger=2)
        results["provider"] = aggregates.run_provider_running_stats(
            spark, stream, f"{out}/provider", f"{ck}/provider")
        stream = stream_parquet(spark, inbox, CLAIMS_SCHEMA, max_files_per_trigger=2)
        results["bursts"] = bursts.run_burst_alerts(spark, stream, f"{out}/bursts", f"{ck}/bursts")
        stream = stream_parquet(spark, inbox, CLAIMS_SCHEMA, max_files_per_trigger=2)
        results["fences"] = fences.run_score_against_fences(
            spark, stream, fences.history_fences(claims), f"{out}/fences", f"{ck}/fences")
        return results

    arrive(staged, inbox, 2)
    run_all()
    arrive(staged, inbox, 6)
    results = run_all()
    expected_employers = (
        claims.where("employer_id is not null").groupBy("employer_id").agg(F.count("*").alias("n"))
    )
    assert rows_of(results["employer"].select("employer_id", F.col("claim_count").alias("n"))) == rows_of(
        expected_employers
    )
    stats = provider_rule.provider_stats(claims).select("provider_id", "claim_count", "flagged_provider")
    assert rows_of(results["provider"].select("provider_id", "claim_count", "flagged_provider")) == rows_of(stats)
    assert rows_of(results["bursts"]) == rows_of(frequency_rule.patient_burst_windows(claims))
    scored_later = claims.where(F.col("visit_date") >= F.lit(fences.DEFAULT_CUTOFF)).count()
    assert results["fences"].count() == scored_later


def test_replayed_stream_batch_counts_once(spark, scratch_dir):
    from claimsieve.streaming.sources import write_batch

    folder = os.path.join(scratch_dir, "batches")
    write_batch(spark.range(4), folder, 0)
    write_batch(spark.range(4), folder, 0)
    write_batch(spark.range(2), folder, 1)
    assert read_batches(spark, folder).count() == 6
    assert read_batches(spark, folder, latest_only=True).count() == 2


def test_csv_reader_refuses_reordered_header(spark, scratch_dir):
    from claimsieve.sources.csv_files import read_claims_csv, write_claims_csv

    claims = read_claims(spark, tables_dir("sf0.001"))
    good = os.path.join(scratch_dir, "good")
    write_claims_csv(claims, good)
    assert rows_of(read_claims_csv(spark, good)) == rows_of(claims)
    reordered = os.path.join(scratch_dir, "reordered")
    cols = list(reversed(CLAIM_COLUMNS))
    claims.select(*cols).write.option("header", True).csv(reordered)
    with pytest.raises(Exception):
        read_claims_csv(spark, reordered).collect()


def test_partial_attempt_is_never_read(spark, scratch_dir):
    from claimsieve.streaming.sources import write_batch

    folder = os.path.join(scratch_dir, "partial")
    for attempt in ("0", "f" * 32):  # rows of attempts that stopped before they were recorded
        partial = spark.range(1).withColumns({"_batch": F.lit(0).cast("long"), "_attempt": F.lit(attempt)})
        partial.write.mode("append").parquet(folder)
    write_batch(spark.range(4), folder, 0)
    assert read_batches(spark, folder).count() == 4
    assert read_batches(spark, folder, latest_only=True).count() == 4
