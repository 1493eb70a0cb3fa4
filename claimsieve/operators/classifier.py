"""A learned claim-level fraud score, trained on the planted labels and scored out of fold.

Features are label-free: the three rules' measurements (provider z-score,
position of the amount between the category quartiles, the patient's
densest window) plus amount ratios to the provider and category means.
Claims are split into folds by a hash of claim_id; each fold is scored by
a gradient-boosted tree model trained on the other folds, so no row's score
comes from a model that saw its claim_id. Features and scores cover the whole
table; each model trains on a bounded sample of the labelled claims.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.columns import amount_value
from claimsieve.functions.joins import BROADCAST_MAX_ROWS, broadcast_if_small, keep, spread_nulls
from claimsieve.operators.amount_rule import category_bounds
from claimsieve.operators.frequency_rule import daily_visits, visit_windows
from claimsieve.operators.provider_rule import provider_stats

# Claims used to train the models, at most about this many.
MAX_TRAINING_ROWS = 2_000_000

FEATURES = (
    "provider_z",
    "has_provider_z",
    "amount_position",
    "has_amount_position",
    "log_amount",
    "has_amount",
    "provider_ratio",
    "category_ratio",
    "densest_window",
    "patient_claims",
)


def claim_features(claims: DataFrame, max_broadcast_rows: int | None = BROADCAST_MAX_ROWS) -> DataFrame:
    """claim_id, the label as a double, and the label-free feature columns; NULLs become 0 plus a flag."""
    amount = amount_value("claim_amount")
    providers = broadcast_if_small(
        provider_stats(claims).select(
            F.col("provider_id").alias("_p"), "provider_z_score", F.col("avg_claim_amount").alias("_p_mean")
        ),
        max_broadcast_rows,
    )
    categories = broadcast_if_small(
        category_bounds(claims)
        .join(
            claims.groupBy("diagnosis_category").agg(F.avg(amount).alias("_c_mean")),
            "diagnosis_category",
        )
        .select(F.col("diagnosis_category").alias("_c"), "q1", "q3", "_c_mean"),
        max_broadcast_rows,
    )
    patients = (  # one row per patient: Spark chooses the join by its size
        visit_windows(daily_visits(claims))
        .groupBy("patient_id")
        .agg(F.max("in_window").alias("_densest"), F.sum("visits").alias("_visits"))
        .select(F.col("patient_id").alias("_pt"), "_densest", "_visits")
    )
    joined = (
        claims.join(providers, F.col("provider_id") == F.col("_p"), "left")
        .join(categories, F.col("diagnosis_category") == F.col("_c"), "left")
        .join(patients, spread_nulls("patient_id", "claim_id") == F.col("_pt"), "left")
    )
    spread = F.greatest(F.col("q3") - F.col("q1"), F.lit(1.0))
    position = (amount - F.col("q3")) / spread
    return joined.select(
        "claim_id",
        F.col("is_injected_fraud").cast("double").alias("label"),
        F.coalesce(F.col("provider_z_score"), F.lit(0.0)).alias("provider_z"),
        F.col("provider_z_score").isNotNull().cast("double").alias("has_provider_z"),
        F.coalesce(position, F.lit(0.0)).alias("amount_position"),
        position.isNotNull().cast("double").alias("has_amount_position"),
        F.coalesce(F.log1p(F.greatest(amount, F.lit(0.0))), F.lit(0.0)).alias("log_amount"),
        amount.isNotNull().cast("double").alias("has_amount"),
        F.coalesce(F.try_divide(amount, F.col("_p_mean")), F.lit(0.0)).alias("provider_ratio"),
        F.coalesce(F.try_divide(amount, F.col("_c_mean")), F.lit(0.0)).alias("category_ratio"),
        F.coalesce(F.col("_densest"), F.lit(0)).cast("double").alias("densest_window"),
        F.coalesce(F.col("_visits"), F.lit(0)).cast("double").alias("patient_claims"),
    )


def learn_claim_fraud_classifier(
    claims: DataFrame,
    folds: int = 3,
    seed: int = 42,
    max_iter: int = 30,
    max_depth: int = 4,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """claim_id and fraud_score in [0, 1] for every claims row, each scored out of fold.

    Above max_training_rows claims, the models train on those whose hashed
    claim_id falls in that share of all.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    features = assembler.transform(claim_features(claims)).withColumn(
        "_fold", F.pmod(F.xxhash64(F.lit(int(seed)), F.col("claim_id")), F.lit(int(folds)))
    ).select("claim_id", "label", "features", "_fold")
    features = keep(features)
    share = min(1.0, max_training_rows / max(features.count(), 1))
    place = F.pmod(F.xxhash64(F.lit("training"), F.lit(int(seed)), F.col("claim_id")), F.lit(1_000_000))
    sample = features.where(place < F.lit(share * 1_000_000))
    scored_parts = []
    for fold in range(int(folds)):
        train = sample.where(F.col("_fold") != fold)
        model = GBTClassifier(maxIter=max_iter, maxDepth=max_depth, seed=seed).fit(train)
        held_out = features.where(F.col("_fold") == fold)
        scored_parts.append(
            model.transform(held_out).select(
                "claim_id", vector_to_array("probability")[1].alias("fraud_score")
            )
        )
    out = scored_parts[0]
    for part in scored_parts[1:]:
        out = out.unionByName(part)
    return out
