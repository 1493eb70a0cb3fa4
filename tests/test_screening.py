"""Screening with chosen thresholds, filters and input; packs, cleaning, deliveries and hindsight."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from claimsieve.__main__ import main
from claimsieve.operators import changes, cleaning, evaluation, quality, reserving, scoring
from claimsieve.plans import jobs, stored
from claimsieve.schema import CLAIMS_SCHEMA, CLAIM_FILE_LINES_SCHEMA, DIAGNOSIS_COSTS_SCHEMA, PATIENTS_SCHEMA
from claimsieve.sources.tables import read_claims
from tests.support import assert_same_rows, duckdb_result, tables_dir

REPORTS = ("kpi_summary", "category_summary", "top_providers", "amount_distribution", "flagged_claims")


@pytest.fixture(scope="module")
def claims(spark):
    return read_claims(spark, tables_dir("sf0.001")).cache()


def largest_employers(claims, n):
    counts = claims.where("employer_id is not null").groupBy("employer_id").count()
    return [r.employer_id for r in counts.orderBy(F.desc("count"), "employer_id").limit(n).collect()]


def test_jobs_without_scores_refuse_screening_options(capsys):
    with pytest.raises(SystemExit):
        main(["label_summary", "/no/tables", "/no/output", "--only-flagged"])
    assert "takes no screening options" in capsys.readouterr().err


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backtest_equals_scoring_each_month_alone(spark, folder):
    claims = read_claims(spark, tables_dir(folder)).cache()
    found = {r.report_month: r for r in evaluation.monthly_screening_backtest(claims).collect()}
    assert sum(r.claim_count for r in found.values()) == claims.where("report_date is not null").count()
    months = sorted(found)
    for month in (months[0], months[3], months[len(months) // 2], months[-1]):
        known = claims.where(F.trunc("report_date", "month") <= F.lit(month))
        fresh = scoring.score_claims(known).where(F.trunc("report_date", "month") == F.lit(month))
        (expected,) = evaluation.evaluate_flags(fresh).collect()
        assert tuple(found[month])[2:] == pytest.approx(tuple(expected))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_unreported_claims_match_duckdb(spark, folder):
    got = jobs.estimate_unreported_claims(spark, tables_dir(folder)).toPandas()
    assert_same_rows(got, duckdb_result(tables_dir(folder), reserving.ESTIMATE_UNREPORTED_CLAIMS_SQL))


def test_unreported_claims_by_hand(spark):
    day = dt.date
    visits = [(day(2026, 4, 5), day(2026, 4, 9)), (day(2026, 4, 5), day(2026, 5, 1)), (day(2026, 5, 2), day(2026, 5, 1))]
    visits += [(day(2026, 5, 2), day(2026, 6, 30)), (day(2026, 6, 1), day(2026, 6, 1)), (day(2026, 6, 1), day(2026, 7, 1)), (None, day(2026, 6, 1))]
    rows = [("c", "p", "e", "v", 1, "F", "k", 10.0, visit, report, False) for visit, report in visits]
    found = reserving.estimate_unreported_claims(spark.createDataFrame(rows, CLAIMS_SCHEMA)).orderBy("visit_month").collect()
    assert [tuple(r)[1:] for r in found] == [(2, 2.0, 20.0, 20.0), (2, 2.0, 20.0, 20.0), (1, 2.0, 10.0, 20.0)]


def test_categories_take_the_profile_spelling(spark):
    names = ["Heart", " hEART ", "day  surgery", "Day Surgery\t", "EYE", "eye", "Other: heart", "", None]
    rows = [(str(i), "p", None, "v", None, "F", n, 1.0, None, None, False) for i, n in enumerate(names)]
    profile = [(n, 1.0, 1.0) for n in ("Heart", "Day Surgery", "Eye", "eye")]
    members = spark.createDataFrame([("p", "E", 40, "M"), ("p", "E", 41, "M")], PATIENTS_SCHEMA)
    cleaned = cleaning.clean_claims(
        spark.createDataFrame(rows + rows, CLAIMS_SCHEMA), members, spark.createDataFrame(profile, DIAGNOSIS_COSTS_SCHEMA)
    ).orderBy("claim_id").collect()
    assert [r.diagnosis_category for r in cleaned] == ["Heart", "Heart", "Day Surgery", "Day Surgery\t", "EYE", "eye", "Other: heart", "", None]
    assert {(r.employer_id, r.age, r.gender) for r in cleaned} == {("E", None, "F")}


def test_cleaned_scores_ignore_repeats(spark, claims, scratch_dir):
    tables = tables_dir("sf0.001")
    patients, costs = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("patients", "diagnosis_costs"))
    once = stored.score_cleaned_claims(spark, claims, patients, costs, f"{scratch_dir}/once").toPandas()
    more = stored.score_cleaned_claims(
        spark, claims.union(claims.limit(500)), patients.union(patients), costs, f"{scratch_dir}/more"
    ).toPandas()
    assert_same_rows(more, once)
    assert len(once) == claims.select("claim_id").distinct().count()


def test_kinds_of_flag_changes(spark):
    def scored(rows):
        return spark.createDataFrame([(c, r != "-", r, 1.0) for c, r in rows], "claim_id string, is_flagged boolean, flag_reasons string, claim_amount double")

    before = scored([("same", "a"), ("up", "-"), ("down", "a"), ("other", "a"), ("gone", "a")])
    after = scored([("same", "a"), ("up", "b"), ("down", "-"), ("other", "b"), ("fresh", "a"), ("quiet", "-")])
    found = {r.claim_id: r for r in changes.flag_changes(before, after).collect()}
    assert {c: r.change for c, r in found.items()} == {"up": "flagged", "down": "cleared", "other": "reasons", "fresh": "new"}
    assert (found["fresh"].reasons_before, found["fresh"].amount_before) == (None, None)


def test_a_delivery_without_valid_lines_changes_no_flag(spark, claims, scratch_dir):
    lines = spark.createDataFrame([("f.csv", 1, ",".join(claims.columns)), ("f.csv", 2, "junk")], CLAIM_FILE_LINES_SCHEMA)
    assert stored.flag_changes_after_delivery(spark, claims, lines, scratch_dir).isEmpty()
    assert not jobs.flag_changes_after_delivery(spark, tables_dir("sf0.001")).isEmpty()


def test_quality_report_refuses_claims_without_an_id(spark, claims):
    costs = spark.createDataFrame([("x", 1.0, 1.0)], DIAGNOSIS_COSTS_SCHEMA)
    broken = claims.withColumn("claim_id", F.when(F.col("age") > 30, F.col("claim_id")))
    with pytest.raises(Exception, match="load refused"):
        quality.claims_quality_report(broken, costs).collect()
