"""Declared schemas and column names of the claims data model."""

from __future__ import annotations

from pyspark.sql import types as T

CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("employer_id", T.StringType()),
        T.StructField("provider_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("diagnosis_category", T.StringType()),
        T.StructField("claim_amount", T.DoubleType()),
        T.StructField("visit_date", T.DateType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("is_injected_fraud", T.BooleanType()),
    ]
)

CLAIM_COLUMNS: tuple[str, ...] = tuple(f.name for f in CLAIMS_SCHEMA.fields)

# Columns that scoring appends to a claims table, in output order.
SCORE_COLUMNS: tuple[str, ...] = (
    "provider_z_score",
    "flagged_provider",
    "upper_bound",
    "lower_bound",
    "flagged_amount",
    "flagged_frequency",
    "flag_reasons",
    "is_flagged",
)

SCORED_SCHEMA = T.StructType(
    list(CLAIMS_SCHEMA.fields)
    + [
        T.StructField("provider_z_score", T.DoubleType()),
        T.StructField("flagged_provider", T.BooleanType()),
        T.StructField("upper_bound", T.DoubleType()),
        T.StructField("lower_bound", T.DoubleType()),
        T.StructField("flagged_amount", T.BooleanType()),
        T.StructField("flagged_frequency", T.BooleanType()),
        T.StructField("flag_reasons", T.StringType()),
        T.StructField("is_flagged", T.BooleanType()),
    ]
)

PATIENTS_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("employer_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
    ]
)

DIAGNOSIS_COSTS_SCHEMA = T.StructType(
    [
        T.StructField("diagnosis_category", T.StringType()),
        T.StructField("mean_cost", T.DoubleType()),
        T.StructField("std_cost", T.DoubleType()),
    ]
)

CLAIM_FILE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Reason texts of the three rules, in the order they are listed in flag_reasons.
PROVIDER_REASON = "provider outlier"
AMOUNT_REASON = "amount outlier"
FREQUENCY_REASON = "frequency outlier"
NO_REASON = "-"
REASON_SEPARATOR = "; "

# Default thresholds of the three rules.
Z_THRESHOLD = 2.5
IQR_MULTIPLIER = 1.5
WINDOW_DAYS = 30
MIN_CLAIMS = 4
