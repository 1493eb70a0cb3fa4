"""Physical plans: scoring stays in the JVM and never shuffles the claims themselves."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimsieve.functions import joins
from claimsieve.operators import experience, frequency_rule, patterns, quality, reports, sampling, scoring
from claimsieve.plans import jobs, stored
from claimsieve.sources.tables import read_claim_file_lines, read_claims, read_patients
from tests.support import tables_dir


@pytest.fixture(autouse=True)
def nothing_persisted(spark):
    """Plans are compared as a new session makes them, not with tables that other tests persisted."""
    joins.release_statistics()
    spark.catalog.clearCache()


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scoring_plan_broadcasts_statistics_and_runs_in_the_jvm(spark):
    claims = read_claims(spark, tables_dir("sf0.01"))
    plan = plan_text(scoring.score_claims(claims))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("BroadcastHashJoin LeftOuter") == 3
    assert "SortMergeJoin" not in plan
    assert "ReusedSubquery" in plan


def test_frequency_window_runs_over_daily_counts(spark):
    claims = read_claims(spark, tables_dir("sf0.01"))
    plan = plan_text(frequency_rule.frequent_patients(claims))
    window_at = plan.index("Window")
    aggregate_at = plan.index("HashAggregate", window_at)
    assert aggregate_at > window_at, "the window must sit above a per-day aggregate"
    assert "partial_count" in plan


def test_only_repeated_rows_are_moved_to_number_copies(spark):
    claims = read_claims(spark, tables_dir("odd"))
    numbered = sampling.number_copies(claims)
    moved = [line for line in plan_text(numbered).splitlines() if "hashpartitioning" in line]
    assert moved and not any("claim_id" in line or "patient_id" in line for line in moved)
    times = claims.groupBy(*claims.columns).count()
    highest = numbered.groupBy(*claims.columns).agg(F.max("_copy").alias("count"), F.count_distinct("_copy").alias("numbers"))
    assert highest.where("count != numbers").isEmpty()
    assert highest.drop("numbers").exceptAll(times).isEmpty() and times.count() == highest.count()


def test_planting_labels_reads_the_marked_claims_from_storage(spark):
    planted = jobs.plant_labels_in_claims(spark, tables_dir("odd"))
    scans = [line for line in plan_text(planted).splitlines() if line.startswith("Location") and "odd/claims.parquet" in line]
    assert len(scans) <= 5, "each step must not repeat the steps before it"


def test_filters_reach_the_scan_of_a_report(spark):
    claims = read_claims(spark, tables_dir("sf0.01"))
    scored = scoring.score_claims(claims)
    plan = plan_text(reports.kpi_summary(reports.filter_claims(scored, ["EMP000001"])))
    assert "PushedFilters: [IsNotNull(employer_id), EqualTo(employer_id,EMP000001)]" in plan


def test_scoring_without_broadcasts_gives_the_same_rows(spark):
    claims = read_claims(spark, tables_dir("odd"))
    broadcast = scoring.score_claims(claims)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = scoring.score_claims(claims, max_broadcast_rows=0)
        assert "SortMergeJoin" in plan_text(shuffled)
        assert shuffled.exceptAll(broadcast).count() == 0
        assert broadcast.exceptAll(shuffled).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_released_statistics_are_recomputed(spark):
    from claimsieve.functions.joins import release_statistics

    claims = read_claims(spark, tables_dir("sf0.001"))
    scored = scoring.score_claims(claims)
    before = scored.where("is_flagged").count()
    assert release_statistics() >= 3
    assert scored.where("is_flagged").count() == before


def test_missing_keys_spread_and_wide_rows_are_not_broadcast(spark):
    rows = spark.range(1000).selectExpr("if(id % 2 = 0, null, 'p') as k", "id")
    assert rows.select(joins.spread_nulls("k", "id").alias("k")).distinct().count() == 501
    wide = spark.range(100).selectExpr("repeat('x', 1000000) as t")
    try:
        assert "hint" in joins.broadcast_if_small(rows)._jdf.queryExecution().logical().toString().lower()
        assert "hint" not in joins.broadcast_if_small(wide)._jdf.queryExecution().logical().toString().lower()
    finally:
        joins.release_statistics()


@pytest.mark.parametrize("pick", [quality.dedupe_claims])
def test_claims_are_sorted_only_after_they_were_moved(spark, pick):
    plan = plan_text(pick(read_claims(spark, tables_dir("sf0.01")))).split("\n\n")[0]
    assert "SortAggregate" not in plan and plan.count("Exchange") == 1
    assert plan.rindex("Sort ") < plan.index("Exchange"), "the plan lists later steps first"


def test_resubmitted_claims_are_moved_once(spark):
    plan = plan_text(patterns.claim_resubmission_changes(read_claims(spark, tables_dir("sf0.01")))).split("\n\n")[0]
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan


def test_members_costs_are_summed_once(spark):
    tables = tables_dir("sf0.01")
    found = experience.employer_cost_experience(read_claims(spark, tables), read_patients(spark, tables))
    sources = found._jdf.queryExecution().withCachedData().collectLeaves()
    assert {sources.apply(i).getClass().getSimpleName() for i in range(sources.size())} == {"InMemoryRelation"}


def test_a_delivery_stores_the_claims_once(spark, scratch_dir):
    claims, lines = (read(spark, tables_dir("sf0.001")) for read in (read_claims, read_claim_file_lines))
    stored.flag_changes_after_delivery(spark, claims, lines, scratch_dir)
    tables = {str(path.parent.parent.relative_to(scratch_dir)) for path in Path(scratch_dir).rglob("v=*/*.parquet")}
    assert tables == {"after/claims"}


def test_the_join_by_patient_moves_flags_and_not_fences(spark, monkeypatch):
    claims = read_claims(spark, tables_dir("sf0.001"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    broadcast = scoring.broadcast_if_small
    monkeypatch.setattr(scoring, "broadcast_if_small", lambda df, rows: broadcast(df, 0 if "_burst_patient" in df.columns else rows))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(scoring.score_claims(claims).select("claim_id", "flag_reasons"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    moved = [step for step in plan.split("\n\n") if ") Exchange\n" in step and "claim_id" in step]
    assert len(moved) == 1 and "flagged_amount" in moved[0]
    assert not any(name in moved[0] for name in ("upper_bound", "claim_amount", "provider_id"))
