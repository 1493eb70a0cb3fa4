"""The dashboard's reports as one pack of files for each employer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.operators import reports
from claimsieve.plans.publish import publish, read_current
from claimsieve.plans.screening import Screening
from claimsieve.schema import SCORED_SCHEMA

# Each report is a table below the target with one folder per value of this column.
PACK = "pack"


def publish_employer_report_packs(
    spark: SparkSession, claims: DataFrame, target: str, screening: Screening
) -> DataFrame:
    """Score all claims once and publish five reports, split into a folder per employer.

    Below target lie kpi_summary, category_summary, top_providers,
    amount_distribution and flagged_claims, each the same as the report
    filtered to that employer. All employers are computed together, so the
    number of jobs does not grow with them. An employer none of whose claims
    are kept has zeros as headline figures and no rows elsewhere. Claims
    without an employer count in the scores and are in no pack. Returns the
    category summaries of all packs.
    """
    base = target.rstrip("/")
    scored = spark.read.schema(SCORED_SCHEMA).parquet(
        publish(spark, screening.score(claims), f"{base}/scored_claims")
    )
    kept = screening.narrow(scored).where(F.col("employer_id").isNotNull())
    if screening.employers:
        employers = spark.createDataFrame([(e,) for e in set(screening.employers)], "employer_id string")
    else:
        employers = reports.employer_options(scored)
    by = ["employer_id"]
    packs = {
        "kpi_summary": employers.join(reports.kpi_summary(kept, by=by), by, "left").na.fill(0),
        "category_summary": reports.category_summary(kept, by=by),
        "top_providers": reports.top_providers(kept, by=by),
        "amount_distribution": reports.amount_distribution(kept, by=by),
        "flagged_claims": reports.flagged_claims(kept),
    }
    for name, report in packs.items():
        split = report.withColumn(PACK, F.col("employer_id")).repartitionByRange(PACK, *report.columns)
        publish(spark, split, f"{base}/{name}", partition_by=[PACK])
    return read_current(spark, f"{base}/category_summary").select(*packs["category_summary"].columns)
