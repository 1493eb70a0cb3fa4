"""Every query with a DuckDB statement agrees with it on the table folders, odd rows included."""

from __future__ import annotations

import pytest

from claimsieve.operators import (
    amount_rule,
    evaluation,
    experience,
    frequency_rule,
    patterns,
    provider_rule,
    quality,
    reports,
    scoring,
)
from claimsieve.plans import jobs
from tests.support import assert_same_rows, duckdb_result, tables_dir

CASES = {
    "provider_stats": provider_rule.PROVIDER_STATS_SQL,
    "provider_outlier_flags": provider_rule.PROVIDER_OUTLIER_FLAGS_SQL,
    "monthly_provider_zscores": provider_rule.MONTHLY_PROVIDER_ZSCORES_SQL,
    "category_bounds": amount_rule.CATEGORY_BOUNDS_SQL,
    "amount_outlier_flags": amount_rule.AMOUNT_OUTLIER_FLAGS_SQL,
    "frequent_patients": frequency_rule.FREQUENT_PATIENTS_SQL,
    "frequency_outlier_flags": frequency_rule.FREQUENCY_OUTLIER_FLAGS_SQL,
    "patient_burst_windows": frequency_rule.PATIENT_BURST_WINDOWS_SQL,
    "patient_claim_profile": frequency_rule.PATIENT_CLAIM_PROFILE_SQL,
    "score_claims": scoring.SCORE_CLAIMS_SQL,
    "claim_flag_explanations": scoring.CLAIM_FLAG_EXPLANATIONS_SQL,
    "employer_options": reports.EMPLOYER_OPTIONS_SQL,
    "kpi_summary": reports.KPI_SUMMARY_SQL,
    "category_summary": reports.CATEGORY_SUMMARY_SQL,
    "top_providers": reports.TOP_PROVIDERS_SQL,
    "amount_distribution": reports.AMOUNT_DISTRIBUTION_SQL,
    "flagged_claims": reports.FLAGGED_CLAIMS_SQL,
    "flag_reason_counts": reports.FLAG_REASON_COUNTS_SQL,
    "employer_claim_summary": reports.EMPLOYER_CLAIM_SUMMARY_SQL,
    "monthly_claim_trend": reports.MONTHLY_CLAIM_TREND_SQL,
    "provider_claim_summary": reports.PROVIDER_CLAIM_SUMMARY_SQL,
    "report_lag_triangle": reports.REPORT_LAG_TRIANGLE_SQL,
    "category_cost_drift": reports.CATEGORY_COST_DRIFT_SQL,
    "evaluate_flags": evaluation.EVALUATE_FLAGS_SQL,
    "label_summary": evaluation.LABEL_SUMMARY_SQL,
    "evaluate_rules_separately": evaluation.EVALUATE_RULES_SEPARATELY_SQL,
    "rule_overlap_matrix": evaluation.RULE_OVERLAP_MATRIX_SQL,
    "evaluate_by_employer": evaluation.EVALUATE_BY_EMPLOYER_SQL,
    "dedupe_claims": quality.DEDUPE_CLAIMS_SQL,
    "duplicate_claim_ids": quality.DUPLICATE_CLAIM_IDS_SQL,
    "claims_quality_report": quality.CLAIMS_QUALITY_REPORT_SQL,
    "patient_attribute_conflicts": quality.PATIENT_ATTRIBUTE_CONFLICTS_SQL,
    "claims_without_patient": quality.CLAIMS_WITHOUT_PATIENT_SQL,
    "employer_cost_experience": experience.EMPLOYER_COST_EXPERIENCE_SQL,
    "provider_shared_patients": patterns.PROVIDER_SHARED_PATIENTS_SQL,
    "enrich_claims_from_patients": quality.ENRICH_CLAIMS_FROM_PATIENTS_SQL,
}

ORDERED = {
    "flagged_claims": ["claim_amount", "claim_id"],
    "employer_options": ["employer_id"],
    "category_summary": ["total_amount", "diagnosis_category"],
    "top_providers": ["provider_z_score", "provider_id"],
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, name, folder):
    d = tables_dir(folder)
    got = getattr(jobs, name)(spark, d).toPandas()
    expected = duckdb_result(d, CASES[name])
    assert_same_rows(got, expected, order_by=ORDERED.get(name))
