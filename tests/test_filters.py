"""Reports under employer and flag filters, and rules at other thresholds, against DuckDB."""

from __future__ import annotations

import pytest

from claimsieve.operators import amount_rule, frequency_rule, provider_rule, reports, scoring
from claimsieve.sources.tables import read_claims
from tests.support import assert_same_rows, duckdb_result, tables_dir

PREFIX = f"\nWITH s AS ({scoring.SCORE_CLAIMS_SQL})"

REPORTS = {
    "kpi_summary": (reports.kpi_summary, reports.KPI_SUMMARY_SQL, None),
    "category_summary": (
        reports.category_summary, reports.CATEGORY_SUMMARY_SQL, ["total_amount", "diagnosis_category"]
    ),
    "top_providers": (reports.top_providers, reports.TOP_PROVIDERS_SQL, ["provider_z_score", "provider_id"]),
    "amount_distribution": (reports.amount_distribution, reports.AMOUNT_DISTRIBUTION_SQL, None),
    "flagged_claims": (reports.flagged_claims, reports.FLAGGED_CLAIMS_SQL, ["claim_amount", "claim_id"]),
}


def filtered_sql(sql: str, employers, only_flagged: bool) -> str:
    assert sql.startswith(PREFIX)
    conditions = ["true"]
    if employers:
        listed = ", ".join(f"'{e}'" for e in employers)
        conditions.append(f"employer_id IN ({listed})")
    if only_flagged:
        conditions.append("is_flagged")
    where = " AND ".join(conditions)
    return (
        f"WITH s0 AS ({scoring.SCORE_CLAIMS_SQL}), s AS (SELECT * FROM s0 WHERE {where})"
        + sql[len(PREFIX):]
    )


@pytest.fixture(scope="module")
def scored(spark):
    kept = scoring.score_claims(read_claims(spark, tables_dir("sf0.01"))).persist()
    yield kept
    kept.unpersist()


@pytest.mark.parametrize(
    "employers, only_flagged",
    [(["EMP000001", "EMP000002", "EMP000003"], False), ([], True), (["EMP000004"], True), (["NOPE"], False)],
)
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_filtered_reports(spark, scored, name, employers, only_flagged):
    operator, sql, order = REPORTS[name]
    got = operator(reports.filter_claims(scored, employers, only_flagged)).toPandas()
    expected = duckdb_result(tables_dir("sf0.01"), filtered_sql(sql, employers, only_flagged))
    assert_same_rows(got, expected, order_by=order)
    if employers == ["NOPE"]:
        if name == "kpi_summary":
            assert got.iloc[0].tolist() == [0, 0.0, 0, 0.0, 0.0]
        else:
            assert len(got) == 0


@pytest.mark.parametrize("z", [1.0, 2.0, 3.0])
def test_provider_rule_at_other_thresholds(spark, z):
    d = tables_dir("odd")
    got = provider_rule.provider_stats(read_claims(spark, d), z_threshold=z).toPandas()
    sql = provider_rule.PROVIDER_STATS_SQL.replace("> 2.5", f"> {z}")
    assert_same_rows(got, duckdb_result(d, sql))


@pytest.mark.parametrize("k", [0.5, 3.0])
def test_amount_rule_at_other_multipliers(spark, k):
    d = tables_dir("odd")
    got = amount_rule.flag_amount_outliers(read_claims(spark, d), iqr_multiplier=k).toPandas()
    sql = amount_rule.AMOUNT_OUTLIER_FLAGS_SQL.replace("1.5 *", f"{k} *")
    assert_same_rows(got, duckdb_result(d, sql))


@pytest.mark.parametrize("days, count", [(7, 2), (60, 6), (0, 2)])
def test_frequency_rule_at_other_windows(spark, days, count):
    d = tables_dir("odd")
    got = frequency_rule.frequent_patients(read_claims(spark, d), window_days=days, min_claims=count).toPandas()
    sql = frequency_rule.FREQUENT_PATIENTS_SQL.replace("INTERVAL 30 DAY", f"INTERVAL {days} DAY").replace(
        "n >= 4", f"n >= {count}"
    )
    assert_same_rows(got, duckdb_result(d, sql))
