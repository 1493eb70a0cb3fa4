"""Claims as CSV: a folder of files with a header, ISO dates and true/false labels.

Quotes are doubled inside quoted fields and white space is kept, so text
with commas, quotes and blanks survives a round trip. NULL is an empty
field, an empty string a quoted empty field, and NaN is written as NaN.
Reading declares the eleven-column schema and checks every file's header
against it, so a file with reordered or renamed columns is refused instead
of being bound by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.schema import CLAIM_COLUMNS, CLAIMS_SCHEMA

_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "dateFormat": "yyyy-MM-dd",
}

# A quoted field may hold line breaks, so a file is read whole by one task. Files
# of at most so many claims keep that task small, however large the table is.
WRITE_OPTIONS = _FORMAT | {"maxRecordsPerFile": 500_000}

# An unquoted empty field reads as nullValue and a quoted one as emptyValue. A
# sentinel no text holds keeps the two apart, so only unquoted empties are NULL.
READ_OPTIONS = dict(
    _FORMAT,
    nullValue="\u0000",
    emptyValue="",
    multiLine=True,
    mode="FAILFAST",
    enforceSchema=False,
)


def write_claims_csv(claims: DataFrame, folder: str) -> None:
    """Write claims to a new folder of CSV files; an existing folder is an error, never replaced."""
    claims.select(*CLAIM_COLUMNS).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(folder)


def read_claims_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder of claims with the declared schema; bad headers or values fail."""
    return spark.read.schema(CLAIMS_SCHEMA).options(**READ_OPTIONS).csv(path)
