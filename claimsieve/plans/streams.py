"""Streaming jobs over a folder of tables: the claims or the file lines read as arriving files.

Each job keeps its checkpoint and output in a stable folder under the
session's shared checkpoint folder, so running it again resumes from the
last committed micro-batch and only processes files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.plans.publish import publish, read_current
from claimsieve.plans.workspace import job_folder
from claimsieve.schema import CLAIM_FILE_LINES_SCHEMA, CLAIMS_SCHEMA
from claimsieve.sources.tables import read_claims, table_path
from claimsieve.streaming import aggregates, bursts, claim_files, fences
from claimsieve.streaming.sources import stream_parquet

MAX_FILES_PER_TRIGGER = 16


def _claims_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_parquet(spark, table_path(tables_dir, "claims"), CLAIMS_SCHEMA, MAX_FILES_PER_TRIGGER)


def stream_employer_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running claim counts, amounts and labelled claims per employer."""
    folder = job_folder(spark, "stream_employer_running_totals", tables_dir)
    return aggregates.run_employer_running_totals(
        spark, _claims_stream(spark, tables_dir), f"{folder}/result", f"{folder}/checkpoint"
    )


def stream_weekly_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly on-time and late claim counts by visit week."""
    folder = job_folder(spark, "stream_weekly_visit_counts", tables_dir)
    return aggregates.run_weekly_visit_counts(
        spark, _claims_stream(spark, tables_dir), f"{folder}/result", f"{folder}/checkpoint"
    )


def stream_provider_running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider means, counts and current z-scores as claims arrive."""
    folder = job_folder(spark, "stream_provider_running_stats", tables_dir)
    return aggregates.run_provider_running_stats(
        spark, _claims_stream(spark, tables_dir), f"{folder}/result", f"{folder}/checkpoint"
    )


def stream_burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per patient with a burst of visits."""
    # Checkpoints of earlier versions counted visits per period and cannot be resumed, so they are left alone.
    folder = f"{job_folder(spark, 'stream_burst_alerts', tables_dir)}/by-patient"
    return bursts.run_burst_alerts(
        spark, _claims_stream(spark, tables_dir), f"{folder}/changes", f"{folder}/checkpoint"
    )


def stream_score_against_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims visited from the cutoff on, scored against fences from the claims before it."""
    folder = job_folder(spark, "stream_score_against_fences", tables_dir)
    try:  # a restart goes on with the fences it began with, though history may have grown
        fixed = read_current(spark, f"{folder}/fences")
    except FileNotFoundError:
        publish(spark, fences.history_fences(read_claims(spark, tables_dir)), f"{folder}/fences")
        fixed = read_current(spark, f"{folder}/fences")
    return fences.run_score_against_fences(
        spark, _claims_stream(spark, tables_dir), fixed, f"{folder}/result", f"{folder}/checkpoint"
    )


def stream_ingest_claim_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered claim file lines loaded continuously, rejects quarantined."""
    folder = job_folder(spark, "stream_ingest_claim_files", tables_dir)
    lines = stream_parquet(
        spark, table_path(tables_dir, "claim_file_lines"), CLAIM_FILE_LINES_SCHEMA, MAX_FILES_PER_TRIGGER
    )
    return claim_files.run_stream_ingest(
        spark, lines, f"{folder}/loaded", f"{folder}/quarantine", f"{folder}/checkpoint"
    )
