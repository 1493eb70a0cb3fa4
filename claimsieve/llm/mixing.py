"""Mixes sources to target weights: how often each document is taken for a training run.

Each source gets a share of the words by its weight. Whole passes over a source
come first; what is left of its target is filled by a weighted sample without
replacement (Efraimidis and Spirakis): documents are taken in the order of
exponential draws divided by their quality weights, until their words reach the
rest. All of it is Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.random import uniform_draw
from claimsieve.llm.stored import store

SOURCE_WEIGHTS = (3, 1, 2)
# Words of the mix as a multiple of the words there are.
TOTAL_SHARE = 1.5
MAX_PASSES = 2
_SEED = 17
# Ranges of draws per unit of their logarithm: a range holds under 1 in 500 documents of a source.
_RANGES = 256


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _targets(sources: DataFrame, weights: Sequence[int], share: float, max_passes: int) -> DataFrame:
    """Add target: the words wanted from each source.

    Sources above max_passes times their size are held there, and the others
    share the rest by weight. Sources in the order of size per weight reach
    their limit one after the other, so one running sum finds the last of them.
    The windows run over the table of sources, one row each.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("_number") % len(weights) + 1)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    first_full = Window.orderBy(F.col("_limit") / F.col("_weight"), "_number").rowsBetween(Window.unboundedPreceding, -1)
    sources = (
        sources.withColumn("_number", F.row_number().over(by_name) - 1)
        .withColumns({"_weight": weight, "_limit": F.col("source_size") * float(max_passes)})
        .withColumns(
            {
                "_total": F.sum("source_size").over(everything) * share,
                "_all": F.sum("_weight").over(everything),
                "_full": F.coalesce(F.sum("_limit").over(first_full), F.lit(0.0)),
                "_before": F.coalesce(F.sum("_weight").over(first_full), F.lit(0.0)),
            }
        )
        .withColumn("_level", (F.col("_total") - F.col("_full")) / (F.col("_all") - F.col("_before")))
    )
    # Levels rise from source to source up to the first that stays below its limit, and fall from there.
    target = F.least(F.max("_level").over(everything) * F.col("_weight"), F.col("_limit"))
    return sources.select("source", "source_size", target.alias("target"))


def _number_copies(docs: DataFrame) -> DataFrame:
    """Add _copy, which counts the rows that agree in _key. Only rows with copies are moved for it."""
    repeated = store(docs.groupBy("_key").count().filter("count > 1").select("_key"), "mix-repeated")
    if repeated.isEmpty():
        return docs.withColumn("_copy", F.lit(1))
    # Equal rows of equal weight can be swapped without changing the mix.
    in_order = F.row_number().over(Window.partitionBy("_key").orderBy("_quality"))
    single = docs.join(repeated, "_key", "left_anti").withColumn("_copy", F.lit(1))
    return single.unionByName(docs.join(repeated, "_key", "left_semi").withColumn("_copy", in_order))


def with_draws(
    docs: DataFrame, size: Column, weight: Column, text: Column, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Add size, _source and the draw that orders the documents of a source.

    Each row has its own draw, also where ids repeat or are null. text may be a
    hash of the text.
    """
    quality = F.greatest(F.coalesce(weight.cast("double"), F.lit(1.0)), F.lit(1e-6))
    source = F.col(source_col).cast("string")
    keyed = docs.withColumns({"size": size, "_source": source, "_quality": quality, "_key": F.xxhash64(id_col, source, text)})
    chance = F.lit(1.0) - uniform_draw(_SEED, "mix", "_key", "_copy")
    drawn = _number_copies(keyed).withColumn("_draw", -F.log(chance) / F.col("_quality") + F.lit(1e-300))
    return drawn.drop("_quality", "_key", "_copy")


def plan_mix(
    drawn: DataFrame, weights: Sequence[int] = SOURCE_WEIGHTS, share: float = TOTAL_SHARE, max_passes: int = MAX_PASSES
) -> DataFrame:
    """One row per source: source_size, target, passes over all of it, and the last draw taken once more.

    Words are summed by source and range of draws first. Only the documents of
    the one range where a source reaches its target are put in order.
    """
    ranges = drawn.select(F.col("_source").alias("source"), "size", "_draw", F.floor(F.log("_draw") * _RANGES).alias("range"))
    sums = store(ranges.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix-sums")
    targets = _targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_passes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes.cast("long"))
    targets = store(targets.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "mix-targets")
    in_order = Window.partitionBy("source").orderBy("range")
    reached = (
        sums.withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        .alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .filter("before <= rest and rest < before + words")
        .select("s.source", "range", "before", "rest")
    )
    reached = store(reached, "mix-ranges")
    by_draw = Window.partitionBy("source").orderBy("_draw")
    last = (
        ranges.alias("r")
        .join(reached.alias("e"), F.col("r.source").eqNullSafe(F.col("e.source")) & (F.col("r.range") == F.col("e.range")))
        .select("r.source", "size", "_draw", "before", "rest")
        .withColumn("upto", F.col("before") + F.sum("size").over(by_draw))
        .filter(F.col("upto") - F.col("size") / 2 <= F.col("rest"))  # the last document may pass the target by half
        .groupBy("source")
        .agg(F.max("_draw").alias("last"))
    )
    from_range = reached.select("source", F.exp(F.col("range") / _RANGES).alias("start"))
    same = lambda other: F.col("t.source").eqNullSafe(F.col(f"{other}.source"))
    plan = targets.alias("t").join(last.alias("l"), same("l"), "left").join(from_range.alias("f"), same("f"), "left")
    # Without a document taken from the range, all draws below it are still taken.
    cut = F.coalesce("l.last", F.col("f.start") * (1 - 1e-12), F.lit(0.0))
    return store(plan.select("t.source", "source_size", "target", "passes", cut.alias("cut")), "mix-plan")


def count_uses(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and uses, the number of times each document is taken."""
    plan = plan.withColumnsRenamed({"source": "_name", "passes": "_passes", "cut": "_cut"})
    joined = drawn.drop("source_size", "target").join(plan, F.col("_source").eqNullSafe(F.col("_name")), "left")
    uses = F.col("_passes") + (F.col("_draw") <= F.col("_cut")).cast("long")
    return joined.withColumn("uses", uses).drop("_name", "_source", "_draw", "_passes", "_cut")


def mix_sources(
    docs: DataFrame,
    weight: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = SOURCE_WEIGHTS,
    share: float = TOTAL_SHARE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Add size, source_size, target and uses to each document.

    weights are given to the sources in the order of their names, null last,
    and repeat. weight is a document's chance within its source relative to
    others; null counts as 1. The same documents give the same mix on any
    cluster. A null source is a source of its own. A text without a word is
    taken as often as the passes over its source and its own draw say, which
    adds nothing. Rows that repeat an id or have none are drawn one by one.
    Columns of the added names are replaced.
    """
    weight = F.lit(1.0) if weight is None else weight
    drawn = with_draws(docs, count_words(F.col(text_col)), weight, F.col(text_col), id_col, source_col)
    light = store(drawn.select("_source", "size", "_draw"), "mix-draws")
    return count_uses(drawn, plan_mix(light, weights, share, max_passes))
