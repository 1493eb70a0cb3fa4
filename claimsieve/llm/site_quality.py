"""Quality of documents judged by their text and by the sites they come from.

A text classifier says how likely each document is to be good. Its verdicts are
averaged per host and per path of a host. Sites with few documents say little,
so their averages are shrunk: a path towards its host and a host towards the
whole corpus, by as much as the spread between sites supports (empirical
Bayes). The shrunk path average, taken without the document itself, then is the
prior of each of its documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from claimsieve.llm.linear_text_model import LinearTextModel
from claimsieve.llm.quality_rules import MIN_PROBABILITY, probability
from claimsieve.llm.stored import store
from claimsieve.llm.textarrays import find_words, text_chunks

# A site average never counts for less than 1 or more than 10,000 documents.
_STRENGTH_RANGE = (1.0, 10_000.0)
# No site makes a text's own evidence pointless.
_RATE_RANGE = (0.02, 0.98)


def _evidence_column(text: Column, model: LinearTextModel) -> Column:
    @arrow_udf("double")
    def evidence(column: pa.Array) -> pa.Array:
        parts = [model.evidence(chunk, find_words(chunk)) for chunk in text_chunks(column)]
        return pa.array(np.concatenate(parts or [np.zeros(0)]), pa.float64())

    return evidence(text)


def _log_odds(rate: Column) -> Column:
    rate = F.least(F.greatest(rate, F.lit(_RATE_RANGE[0])), F.lit(_RATE_RANGE[1]))
    return F.log(rate / (F.lit(1.0) - rate))


def _site(columns: Sequence[str]) -> Column:
    return F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"k{i}") for i, c in enumerate(columns)])


def _strength(sites: DataFrame, mean: str, parent: str) -> float:
    """How many documents the parent's average is worth, by the method of moments."""
    spread = F.col("n") * (F.col(mean) - F.col(parent)) ** 2
    noise = F.col(parent) * (1 - F.col(parent))
    row = sites.agg(
        F.sum(spread).alias("spread"), F.sum(noise).alias("noise"), F.sum("n").alias("n"), F.count("*").alias("sites"),
        F.sum(noise * F.col("n")).alias("scale"),
    ).first()
    if not row["sites"] or not row["scale"]:
        return _STRENGTH_RANGE[1]
    between = max(row["spread"] - row["noise"], 0.0) / row["n"]
    within = row["scale"] / row["n"]
    return float(np.clip(within / between if between > 0 else np.inf, *_STRENGTH_RANGE))


def _shrunk(good: Column, n: Column, worth: float | Column, parent: float | Column) -> Column:
    """The average good / n, drawn to its parent's as if the parent gave worth more documents."""
    return (good + worth * parent) / (n + worth)


def site_rates(scored: DataFrame, host: Sequence[str], path: Sequence[str]) -> DataFrame:
    """Shrunk averages of the column p: one row per path, with its host_rate and path_rate.

    The columns in_host, in_path and corpus hold what without_own needs: counts,
    sums, and how much the averages above them are worth.
    """
    paths = store(
        scored.groupBy(_site(host).alias("host"), _site(path).alias("path")).agg(
            F.count("*").alias("n"), F.sum("p").alias("good")
        ),
        "site-counts",
    )
    corpus = float(paths.agg((F.sum("good") + 1) / (F.sum("n") + 2)).first()[0] or 0.5)
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    hosts = hosts.withColumns({"mean": F.col("good") / F.col("n"), "parent": F.lit(corpus)})
    worth = F.lit(_strength(hosts, "mean", "parent"))
    hosts = hosts.select(
        "host",
        F.struct("good", "n", worth.alias("worth")).alias("in_host"),
        _shrunk(F.col("good"), F.col("n"), worth, F.lit(corpus)).alias("host_rate"),
    )
    paths = paths.join(hosts, "host").withColumn("mean", F.col("good") / F.col("n"))
    worth = F.lit(_strength(paths, "mean", "host_rate"))
    return paths.select(
        "path",
        "host_rate",
        _shrunk(F.col("good"), F.col("n"), worth, F.col("host_rate")).alias("path_rate"),
        "in_host",
        F.struct("good", "n", worth.alias("worth")).alias("in_path"),
        F.lit(corpus).alias("corpus"),
    )


def without_own(sites: Column, p: Column) -> Column:
    """The path_rate of a row of site_rates as it would be without one document of score p."""
    rate = sites["corpus"]
    for level in (sites["in_host"], sites["in_path"]):
        rate = _shrunk(level["good"] - p, level["n"] - 1, level["worth"], rate)
    return rate


def judge_documents(
    docs: DataFrame,
    model: LinearTextModel,
    base_rate: float = 0.5,
    host: Sequence[str] = ("source",),
    path: Sequence[str] = ("source", "lang"),
    text_col: str = "text",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add evidence, host_rate, path_rate, probability and kept to each document.

    base_rate is the share of good documents expected before any text is read.
    The columns of path must contain those of host. Null and empty site names
    are one site. A text without a word gives no evidence, and is not kept.
    The texts are scored twice, once to average the sites and once for the
    result, which is cheaper than storing or shuffling them. Columns of the
    added names are replaced, and columns named _path or _sites are dropped.
    """
    prior = float(np.log(base_rate / (1 - base_rate)))
    evidence = _evidence_column(F.col(text_col), model)
    first = docs.select(*dict.fromkeys([*host, *path]), probability(evidence + F.lit(prior)).alias("p"))
    rates = store(site_rates(first, host, path), "site-rates")
    rates = rates.select(F.col("path").alias("_path"), "host_rate", "path_rate", F.struct("*").alias("_sites"))
    scored = docs.drop("host_rate", "path_rate", "_sites").withColumns({"evidence": evidence, "_path": _site(path)})
    others = without_own(F.col("_sites"), probability(F.col("evidence") + F.lit(prior)))
    out = scored.join(rates, "_path", "left").withColumn("probability", probability(F.col("evidence") + _log_odds(others)))
    out = out.drop("_path", "_sites")
    has_word = F.coalesce(F.col(text_col), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return out.withColumn("kept", has_word & (F.col("probability") >= min_probability))
