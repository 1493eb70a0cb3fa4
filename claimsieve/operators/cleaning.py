"""Claims made fit for scoring: one row per claim, known members, profiled category names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.joins import broadcast_if_small
from claimsieve.operators.quality import dedupe_claims, enrich_claims_from_patients
from claimsieve.schema import CLAIM_COLUMNS


def clean_claims(claims: DataFrame, patients: DataFrame, costs: DataFrame) -> DataFrame:
    """The current row of each claim, with missing member data filled and categories respelt.

    Repeats would count twice in averages and visit bursts, and a misspelt
    category would get fences of its own.
    """
    current = enrich_claims_from_patients(dedupe_claims(claims), patients)
    return respell_categories(current, costs)


def respell_categories(claims: DataFrame, costs: DataFrame) -> DataFrame:
    """Claims with each diagnosis_category spelt as in the cost profile.

    Names match when they differ only in case, in blanks at either end or in
    the length of inner runs of blanks. A name the profile holds stays, as does
    one that matches no profile name or more than one.
    """
    names = costs.select("diagnosis_category").where("diagnosis_category is not null").distinct()
    spelling = (
        names.groupBy(_name_key("diagnosis_category").alias("_key"))
        .agg(F.collect_list("diagnosis_category").alias("_names"))
    )
    joined = claims.join(broadcast_if_small(spelling), _name_key("diagnosis_category") == F.col("_key"), "left")
    respelt = F.when(F.size("_names") == 1, F.col("_names")[0])
    category = F.coalesce(respelt, F.col("diagnosis_category")).alias("diagnosis_category")
    return joined.select(*[category if c == "diagnosis_category" else F.col(c) for c in CLAIM_COLUMNS])


def _name_key(col: str) -> Column:
    return F.lower(F.regexp_replace(F.trim(F.col(col)), " +", " "))
