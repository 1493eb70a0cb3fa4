"""What a delivery of claims altered in the flags of the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per claim whose flags differ between two scored tables with one row per claim_id.

    change is new (flagged, and not in the table before), flagged, cleared, or
    reasons when the claim stays flagged for other reasons. New claims that are
    not flagged and claims missing afterwards are left out.
    """
    earlier = before.select(
        "claim_id",
        F.col("is_flagged").alias("_was_flagged"),
        F.col("flag_reasons").alias("reasons_before"),
        F.col("claim_amount").alias("amount_before"),
    )
    change = (
        F.when(F.col("_was_flagged").isNull(), F.when(F.col("is_flagged"), F.lit("new")))
        .when(F.col("reasons_before") == F.col("flag_reasons"), F.lit(None))
        .when(~F.col("_was_flagged"), F.lit("flagged"))
        .when(~F.col("is_flagged"), F.lit("cleared"))
        .otherwise(F.lit("reasons"))
    )
    return (
        after.join(earlier, "claim_id", "left")
        .select(
            "claim_id",
            change.alias("change"),
            "reasons_before",
            F.col("flag_reasons").alias("reasons_after"),
            "amount_before",
            F.col("claim_amount").alias("amount_after"),
        )
        .where(F.col("change").isNotNull())
    )
