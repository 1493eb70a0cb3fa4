"""One job per published query, over a folder of stored tables.

Each job takes a SparkSession and the folder holding the tables, reads the
tables it needs with their declared schemas, and returns a lazy DataFrame.
Jobs that score claims and filter them also take a Screening: thresholds, an
employer list, a flag filter, and a claims CSV to read instead of the table.
Others that such a CSV is enough for take its path alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.operators import (
    amount_rule,
    classifier,
    cleaning,
    distinct_counts,
    evaluation,
    experience,
    frequency_rule,
    labeling,
    patterns,
    provider_rule,
    quality,
    reports,
    reserving,
    sampling,
    scoring,
)
from claimsieve.plans import report_packs, stored
from claimsieve.plans.publish import publish
from claimsieve.plans.screening import DEFAULT, Screening, choose_claims
from claimsieve.plans.workspace import job_folder
from claimsieve.schema import CLAIMS_SCHEMA, SCORED_SCHEMA
from claimsieve.sources import claim_files
from claimsieve.sources.tables import (
    read_claim_file_lines,
    read_claims,
    read_diagnosis_costs,
    read_patients,
)


def _scored(spark: SparkSession, tables_dir: str, screening: Screening = DEFAULT) -> DataFrame:
    return screening.score(screening.claims(spark, tables_dir))


def _view(spark: SparkSession, tables_dir: str, screening: Screening) -> DataFrame:
    return screening.narrow(_scored(spark, tables_dir, screening))


def _stored(spark: SparkSession, claims: DataFrame, target: str) -> DataFrame:
    return spark.read.schema(CLAIMS_SCHEMA).parquet(publish(spark, claims, target))


def provider_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-provider mean, count, z-score and outlier flag."""
    return provider_rule.provider_stats(read_claims(spark, tables_dir))


def provider_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims with their provider's z-score and outlier flag."""
    return provider_rule.flag_provider_outliers(read_claims(spark, tables_dir))


def category_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and fences per diagnosis category."""
    return amount_rule.category_bounds(read_claims(spark, tables_dir))


def amount_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims with their category fences and the amount-outlier flag."""
    return amount_rule.flag_amount_outliers(read_claims(spark, tables_dir))


def approx_category_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched quartiles and fences per diagnosis category."""
    return amount_rule.approx_category_bounds(read_claims(spark, tables_dir))


def approx_amount_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount-outlier flags against sketched fences."""
    return amount_rule.approx_flag_amount_outliers(read_claims(spark, tables_dir))


def frequent_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with a burst of visits."""
    return frequency_rule.frequent_patients(read_claims(spark, tables_dir))


def frequency_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims flagged when their patient ever had a burst of visits."""
    return frequency_rule.flag_frequency_outliers(read_claims(spark, tables_dir))


def patient_burst_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest qualifying window of each bursting patient."""
    return frequency_rule.patient_burst_windows(read_claims(spark, tables_dir))


def patient_claim_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-patient volume, providers, cost, visit span and densest window."""
    return frequency_rule.patient_claim_profile(read_claims(spark, tables_dir))


def score_claims(spark: SparkSession, tables_dir: str, screening: Screening = DEFAULT) -> DataFrame:
    """Every claim scored by the three rules, with reasons and the combined flag."""
    return _scored(spark, tables_dir, screening)


def claim_flag_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flagged claim and fired rule with the value and threshold."""
    return scoring.claim_flag_explanations(read_claims(spark, tables_dir))


def monthly_provider_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider statistics within each visit month."""
    return provider_rule.monthly_provider_zscores(read_claims(spark, tables_dir))


def robust_provider_outliers_iterative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider outliers with flagged providers removed from the baseline round by round."""
    return provider_rule.robust_provider_outliers(read_claims(spark, tables_dir))


def filter_claims(spark: SparkSession, tables_dir: str, screening: Screening = DEFAULT) -> DataFrame:
    """Scored claims that the filters keep; by default all."""
    return _view(spark, tables_dir, screening)


def employer_options(spark: SparkSession, tables_dir: str, claims_csv: str | None = None) -> DataFrame:
    """Distinct employers for the filter list, of the claims table or a claims CSV."""
    return reports.employer_options(choose_claims(spark, tables_dir, claims_csv))


def kpi_summary(spark: SparkSession, tables_dir: str, screening: Screening = DEFAULT) -> DataFrame:
    """Headline figures over the scored claims."""
    return reports.kpi_summary(_view(spark, tables_dir, screening))


def category_summary(spark: SparkSession, tables_dir: str, screening: Screening = DEFAULT) -> DataFrame:
    """Amount and flagged claims per category."""
    return reports.category_summary(_view(spark, tables_dir, screening))


def top_providers(spark: SparkSession, tables_dir: str, screening: Screening = DEFAULT) -> DataFrame:
    """The ten providers with the highest z-score."""
    return reports.top_providers(_view(spark, tables_dir, screening))


def amount_distribution(spark: SparkSession, tables_dir: str, screening: Screening = DEFAULT) -> DataFrame:
    """Box statistics per category and amount flag."""
    return reports.amount_distribution(_view(spark, tables_dir, screening))


def flagged_claims(spark: SparkSession, tables_dir: str, screening: Screening = DEFAULT) -> DataFrame:
    """Audit list of flagged claims, largest first."""
    return reports.flagged_claims(_view(spark, tables_dir, screening))


def flag_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims and amounts per combination of reasons."""
    return reports.flag_reason_counts(_scored(spark, tables_dir))


def employer_claim_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-employer volume, cost and flagged share."""
    return reports.employer_claim_summary(_scored(spark, tables_dir))


def monthly_claim_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims, cost and flags per month of visit."""
    return reports.monthly_claim_trend(_scored(spark, tables_dir))


def provider_claim_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-provider volume, patients, cost, z-score and flagged claims."""
    return reports.provider_claim_summary(_scored(spark, tables_dir))


def report_lag_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims development triangle by visit month and reporting delay."""
    return reports.report_lag_triangle(read_claims(spark, tables_dir))


def category_cost_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed amounts per category against the cost profile."""
    return reports.category_cost_drift(
        read_claims(spark, tables_dir), read_diagnosis_costs(spark, tables_dir)
    )


def evaluate_flags(spark: SparkSession, tables_dir: str, screening: Screening = DEFAULT) -> DataFrame:
    """Combined flag against the planted label."""
    return evaluation.evaluate_flags(_scored(spark, tables_dir, screening))


def label_summary(spark: SparkSession, tables_dir: str, claims_csv: str | None = None) -> DataFrame:
    """Prevalence of the planted label in the claims table or a claims CSV."""
    return evaluation.label_summary(choose_claims(spark, tables_dir, claims_csv))


def evaluate_rules_separately(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule and their combination against the label."""
    return evaluation.evaluate_rules_separately(_scored(spark, tables_dir))


def rule_overlap_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the rules fire together, by label."""
    return evaluation.rule_overlap_matrix(_scored(spark, tables_dir))


def threshold_sweep_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall over the default grid of thresholds."""
    return evaluation.threshold_sweep_evaluation(read_claims(spark, tables_dir))


def evaluate_by_employer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the combined flag per employer."""
    return evaluation.evaluate_by_employer(_scored(spark, tables_dir))


def dedupe_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per claim."""
    return quality.dedupe_claims(read_claims(spark, tables_dir))


def duplicate_claim_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim ids occurring in more than one row."""
    return quality.duplicate_claim_ids(read_claims(spark, tables_dir))


def claims_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation counts; evaluation fails when claim_ids are missing."""
    return quality.claims_quality_report(
        read_claims(spark, tables_dir), read_diagnosis_costs(spark, tables_dir)
    )


def patient_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients whose claims disagree on employer, age or gender."""
    return quality.patient_attribute_conflicts(read_claims(spark, tables_dir))


def claims_without_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims whose patient is missing from the registry."""
    return quality.claims_without_patient(
        read_claims(spark, tables_dir), read_patients(spark, tables_dir)
    )


def enrich_claims_from_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims with missing attributes filled from an unambiguous registry."""
    return quality.enrich_claims_from_patients(
        read_claims(spark, tables_dir), read_patients(spark, tables_dir)
    )


def ingest_claim_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the valid lines of every delivered claim file to the loaded claims, typed.

    Rejected lines are quarantined with their reason. Lines handled before are
    skipped, so a rerun adds nothing twice. Returns the loaded table.
    """
    folder = job_folder(spark, "ingest_claim_files", tables_dir)
    return stored.append_claim_files(spark, read_claim_file_lines(spark, tables_dir), f"{folder}/lines")


def claim_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines of the delivered claim files with their first failed check."""
    return claim_files.claim_line_rejects(read_claim_file_lines(spark, tables_dir))


def claim_file_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines read, loaded and rejected, and the header check."""
    return claim_files.claim_file_load_summary(read_claim_file_lines(spark, tables_dir))


def upsert_claim_files_into_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claims table merged with delivered files, latest version per claim."""
    return stored.upsert_claim_files_into_claims(
        spark,
        read_claims(spark, tables_dir),
        read_claim_file_lines(spark, tables_dir),
        job_folder(spark, "upsert_claim_files_into_claims", tables_dir),
    )


def incremental_score_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files merged one delivery folder per batch, in folder order, scores kept current.

    A batch is every file of one delivery folder (the path without the file
    name), so the number of batches, and of rescorings, follows deliveries
    rather than files.
    """
    lines = read_claim_file_lines(spark, tables_dir)
    return stored.incremental_score_upsert_by_folder(
        spark,
        read_claims(spark, tables_dir),
        lines,
        job_folder(spark, "incremental_score_upsert", tables_dir),
    ).select(*SCORED_SCHEMA.fieldNames())


def export_claims_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims written as CSV with a header and read back with the declared schema."""
    return stored.export_claims_csv(
        spark, read_claims(spark, tables_dir), job_folder(spark, "export_claims_csv", tables_dir)
    )


def materialize_scored_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims scored once and stored for the reports to reuse."""
    return stored.materialize_scored_claims(
        spark,
        read_claims(spark, tables_dir),
        job_folder(spark, "materialize_scored_claims", tables_dir),
    )


def score_and_publish_reports(
    spark: SparkSession, tables_dir: str, screening: Screening = DEFAULT, target: str | None = None
) -> DataFrame:
    """The dashboard job: all reports under the chosen thresholds and filters; returns the flagged claims."""
    return stored.score_and_publish_reports(
        spark,
        screening.claims(spark, tables_dir),
        target or job_folder(spark, "score_and_publish_reports", tables_dir),
        screening.employers,
        screening.only_flagged,
        **screening.thresholds(),
    )


def sample_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded sample of 1.5% of the claims rows, exact in size."""
    return sampling.sample_exact(read_claims(spark, tables_dir), fraction=0.015, seed=42)


def audit_sample_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty seeded flagged claims per combination of reasons, for manual audit."""
    return sampling.audit_sample_flagged(_scored(spark, tables_dir), n=50, seed=42)


def inject_provider_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims with five seeded providers marked up and labelled."""
    claims = read_claims(spark, tables_dir)
    providers = labeling.seeded_providers(claims, 5, seed=42)
    return labeling.inject_provider_markup(claims, providers, seed=42)


def inject_amount_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims with an exact 1.5% seeded sample multiplied and labelled."""
    return labeling.inject_amount_spikes(read_claims(spark, tables_dir), seed=42)


def inject_visit_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims plus labelled bursts of visits for fifteen seeded registry patients."""
    return labeling.inject_visit_bursts(
        read_claims(spark, tables_dir),
        read_patients(spark, tables_dir),
        read_diagnosis_costs(spark, tables_dir),
        seed=42,
    )


def synthesize_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base claims for the registry, four per registered patient."""
    patients = read_patients(spark, tables_dir)
    return labeling.synthesize_claims(
        patients, read_diagnosis_costs(spark, tables_dir), n=4 * patients.count(), seed=42
    )


def plant_labels_in_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claims table with markup, spikes and bursts planted and labelled."""
    folder = job_folder(spark, "plant_labels_in_claims", tables_dir)
    claims, costs = read_claims(spark, tables_dir), read_diagnosis_costs(spark, tables_dir)
    return labeling.plant_labels_in_claims(claims, costs, seed=42, store=lambda df: _stored(spark, df, folder))


def build_labeled_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A labelled synthetic table as large as the stored claims table, written and read back."""
    n = read_claims(spark, tables_dir).count()
    folder = job_folder(spark, "build_labeled_claims", tables_dir)
    costs = read_diagnosis_costs(spark, tables_dir)
    built = labeling.build_labeled_claims(spark, costs, n, store=lambda df: _stored(spark, df, f"{folder}/marked"))
    return _stored(spark, built, folder)


def approx_distinct_patients_per_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched distinct patients per provider, exact for small providers."""
    return distinct_counts.approx_distinct_patients_per_provider(read_claims(spark, tables_dir))


def learn_claim_fraud_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold learned fraud score for every claims row."""
    return classifier.learn_claim_fraud_classifier(read_claims(spark, tables_dir))


def provider_peer_group_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider scores among providers with the same main diagnosis category."""
    return patterns.provider_peer_group_outliers(read_claims(spark, tables_dir))


def patient_provider_hopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients who see many providers for one diagnosis category within a short time."""
    return patterns.patient_provider_hopping(read_claims(spark, tables_dir))


def claim_resubmission_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed between the versions of each resubmitted claim."""
    return patterns.claim_resubmission_changes(read_claims(spark, tables_dir))


def publish_employer_report_packs(
    spark: SparkSession, tables_dir: str, screening: Screening = DEFAULT, target: str | None = None
) -> DataFrame:
    """The dashboard's five reports for each chosen employer; returns all category summaries."""
    return report_packs.publish_employer_report_packs(
        spark,
        screening.claims(spark, tables_dir),
        target or job_folder(spark, "publish_employer_report_packs", tables_dir),
        screening,
    )


def score_cleaned_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims freed of repeats, gaps and misspelt categories, then scored."""
    return stored.score_cleaned_claims(
        spark,
        read_claims(spark, tables_dir),
        read_patients(spark, tables_dir),
        read_diagnosis_costs(spark, tables_dir),
        job_folder(spark, "score_cleaned_claims", tables_dir),
    )


def flag_changes_after_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims whose flags changed once the delivered files were merged."""
    return stored.flag_changes_after_delivery(
        spark,
        read_claims(spark, tables_dir),
        read_claim_file_lines(spark, tables_dir),
        job_folder(spark, "flag_changes_after_delivery", tables_dir),
    )


def monthly_screening_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the rules found each month's fraud from the claims reported until then."""
    return evaluation.monthly_screening_backtest(read_claims(spark, tables_dir))


def estimate_unreported_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported and expected claims per visit month."""
    return reserving.estimate_unreported_claims(read_claims(spark, tables_dir))


def employer_cost_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employer's claim cost against what its members' age and gender lead one to expect."""
    return experience.employer_cost_experience(read_claims(spark, tables_dir), read_patients(spark, tables_dir))


def provider_shared_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of providers with patients in common, against the number to expect by chance."""
    return patterns.provider_shared_patients(read_claims(spark, tables_dir))


def rebilled_treatments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treatments that a provider may have billed twice under different claim numbers."""
    cleaned = cleaning.clean_claims(
        read_claims(spark, tables_dir), read_patients(spark, tables_dir), read_diagnosis_costs(spark, tables_dir)
    )
    return patterns.rebilled_treatments(cleaned)


def explain_employer_cost_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each employer's claim cost changed between two half-years: volume, diagnoses or prices."""
    cleaned = cleaning.clean_claims(
        read_claims(spark, tables_dir), read_patients(spark, tables_dir), read_diagnosis_costs(spark, tables_dir)
    )
    return experience.explain_employer_cost_change(cleaned)


def tune_rule_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thresholds chosen on earlier claims, tested on later ones against the defaults."""
    return evaluation.tune_rule_thresholds(read_claims(spark, tables_dir))


def estimate_flag_quality_by_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the flags, estimated from a random audit of 2,000 flagged and unflagged claims each."""
    folder = job_folder(spark, "estimate_flag_quality_by_audit", tables_dir)
    scored = stored.materialize_scored_claims(spark, read_claims(spark, tables_dir), folder)
    return evaluation.estimate_flag_quality_by_audit(scored)


def recover_rejected_claim_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair rejected claim lines that only write a value in another common form, and load them."""
    folder = job_folder(spark, "recover_rejected_claim_lines", tables_dir)
    return stored.recover_rejected_claim_lines(spark, read_claim_file_lines(spark, tables_dir), f"{folder}/lines")
