"""claimsieve: screening health-insurance claims for anomalies on Spark.

The library flags providers whose average claim is unusually high, claims
priced outside the interquartile fences of their diagnosis category and
patients with bursts of visits; explains the flags; builds summary and audit
tables; measures the rules against planted labels; loads delivered claim
files; and keeps scores current in batch and streaming jobs.

Every operator is a DataFrame -> DataFrame transformation made of built-in
Spark expressions, so Catalyst plans the work and it runs at cluster scale.
"""

from claimsieve.schema import CLAIM_COLUMNS, CLAIMS_SCHEMA, SCORE_COLUMNS

__all__ = ["CLAIM_COLUMNS", "CLAIMS_SCHEMA", "SCORE_COLUMNS"]
