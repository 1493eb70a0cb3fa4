"""What a user chooses for a screening: thresholds, filters, and where the claims are."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimsieve.operators import reports, scoring
from claimsieve.schema import IQR_MULTIPLIER, MIN_CLAIMS, WINDOW_DAYS, Z_THRESHOLD
from claimsieve.sources.csv_files import read_claims_csv
from claimsieve.sources.tables import read_claims


def choose_claims(spark: SparkSession, tables_dir: str, claims_csv: str | None = None) -> DataFrame:
    """The claims of a CSV file or folder if one is given, else the claims table."""
    return read_claims_csv(spark, claims_csv) if claims_csv else read_claims(spark, tables_dir)


@dataclass(frozen=True)
class Screening:
    """Rule thresholds, report filters and an optional claims CSV to read instead of the claims table.

    An empty employer list keeps all employers. Filters narrow reports only:
    scores always come from all claims.
    """

    z_threshold: float = Z_THRESHOLD
    iqr_multiplier: float = IQR_MULTIPLIER
    window_days: int = WINDOW_DAYS
    min_claims: int = MIN_CLAIMS
    employers: tuple[str, ...] = ()
    only_flagged: bool = False
    claims_csv: str | None = None

    def claims(self, spark: SparkSession, tables_dir: str) -> DataFrame:
        return choose_claims(spark, tables_dir, self.claims_csv)

    def thresholds(self) -> dict[str, float]:
        """The rule thresholds, named as score_claims takes them."""
        return {name: getattr(self, name) for name in ("z_threshold", "iqr_multiplier", "window_days", "min_claims")}

    def score(self, claims: DataFrame) -> DataFrame:
        """All claims, scored with the chosen thresholds."""
        return scoring.score_claims(claims, **self.thresholds())

    def narrow(self, scored: DataFrame) -> DataFrame:
        """The scored claims that the filters keep."""
        return reports.filter_claims(scored, self.employers, self.only_flagged)


DEFAULT = Screening()
