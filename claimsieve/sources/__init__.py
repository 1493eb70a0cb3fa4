"""Readers and writers: stored tables, CSV exports and delivered claim files."""

from claimsieve.sources.tables import (
    read_claim_file_lines,
    read_claims,
    read_diagnosis_costs,
    read_patients,
    read_table,
)

__all__ = [
    "read_claim_file_lines",
    "read_claims",
    "read_diagnosis_costs",
    "read_patients",
    "read_table",
]
