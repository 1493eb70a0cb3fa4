"""Reading the stored tables with their declared schemas.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``. Schemas are declared, never inferred, so a column with
the wrong type fails the read instead of changing a rule's meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimsieve.schema import (
    CLAIM_FILE_LINES_SCHEMA,
    CLAIMS_SCHEMA,
    DIAGNOSIS_COSTS_SCHEMA,
    PATIENTS_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read one Parquet table from a folder of tables, with a declared schema if given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(tables_dir, name))
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def read_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claims table with the eleven declared columns, in order."""
    return read_table(spark, tables_dir, "claims", CLAIMS_SCHEMA)


def read_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member registry."""
    return read_table(spark, tables_dir, "patients", PATIENTS_SCHEMA)


def read_diagnosis_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cost profile per diagnosis category."""
    return read_table(spark, tables_dir, "diagnosis_costs", DIAGNOSIS_COSTS_SCHEMA)


def read_claim_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of delivered claim CSV files."""
    return read_table(spark, tables_dir, "claim_file_lines", CLAIM_FILE_LINES_SCHEMA)
