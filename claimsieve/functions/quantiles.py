"""Exact grouped quantiles without holding a whole group in one task.

A mergeable sketch (percentile_approx) first brackets each wanted order
statistic between two values whose ranks differ from the target by more
than the sketch's rank error. Rows below the bracket are only counted; rows
inside it, a small fraction of the group, are ranked exactly. The result
equals the exact quantile, interpolated between neighbouring order
statistics as Spark's percentile does, while the memory per group is
bounded by the sketch and the bracket, not by the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.joins import BROADCAST_MAX_ROWS, broadcast_if_small, keep

# Sketch accuracy; its rank error is at most n / accuracy.
SKETCH_ACCURACY = 10_000
# Bracket half-width, in multiples of the sketch's rank error.
BRACKET_FACTOR = 3.0
# Groups under this many sketch-error units are ranked whole.
SMALL_GROUP_FACTOR = 2
# percentile keeps a count per distinct value of a group; it is used when no group has more of them.
PERCENTILE_MAX_GROUP = 5_000_000


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = SKETCH_ACCURACY,
    max_broadcast_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """One row per group: the exact quantiles of value_col for each probability.

    With the group's n non-null values sorted x[0..n-1] and h = (n - 1) p,
    the quantile interpolates linearly between x[floor(h)] and x[ceil(h)].
    Groups without a non-null value get NULL quantiles.
    """
    keys = list(group_cols)
    probs = [float(p) for p in probabilities]
    delta = BRACKET_FACTOR / float(accuracy)
    edges = []
    for p in probs:
        edges += [max(0.0, p - delta), min(1.0, p + delta)]
    groups = df.groupBy(*keys).agg(
        F.count(value_col).alias("_n"),
        F.min(value_col).alias("_min"),
        F.max(value_col).alias("_max"),
        F.percentile_approx(value_col, F.array(*[F.lit(e) for e in edges]), int(accuracy)).alias("_edges"),
    )
    # Wanted 0-based ranks: floor and ceiling of (n - 1) p for every probability.
    ranks = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1).cast("double") * F.lit(p)
        ranks += [
            (f"_lo{i}", F.floor(h).cast("long"), i),
            (f"_hi{i}", F.ceil(h).cast("long"), i),
        ]
    # Below SMALL_GROUP values the discreteness of ranks exceeds the bracket, and the
    # group is small enough to rank whole: the bracket is then its full range.
    small = F.col("_n") < F.lit(SMALL_GROUP_FACTOR * int(accuracy))
    bounds = groups.select(
        *keys,
        "_n",
        *[
            F.when(small, F.col("_min")).otherwise(F.col("_edges")[2 * i]).alias(f"_a{i}")
            for i in range(len(probs))
        ],
        *[
            F.when(small, F.col("_max")).otherwise(F.col("_edges")[2 * i + 1]).alias(f"_b{i}")
            for i in range(len(probs))
        ],
        *[expr.alias(name) for name, expr, _ in ranks],
    )
    bounds = broadcast_if_small(bounds, max_broadcast_rows)
    rows = df.where(F.col(value_col).isNotNull()).select(*keys, F.col(value_col).alias("_v"))
    tagged = rows.join(bounds, keys, "inner")
    below = tagged.groupBy(*keys).agg(
        *[F.count_if(F.col("_v") < F.col(f"_a{i}")).alias(f"_below{i}") for i in range(len(probs))]
    )
    band_entries = F.array(
        *[
            F.when(F.col("_v").between(F.col(f"_a{i}"), F.col(f"_b{i}")), F.lit(i))
            for i in range(len(probs))
        ]
    )
    band = (
        tagged.select(*keys, "_v", F.explode(band_entries).alias("_i"))
        .where(F.col("_i").isNotNull())
        .groupBy(*keys, "_i", "_v")
        .agg(F.count("*").alias("_c"))
    )
    w = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked_band = band.select(
        *keys, "_i", "_v", (F.sum("_c").over(w) - F.col("_c")).alias("_start"), F.sum("_c").over(w).alias("_end")
    )
    located = ranked_band.join(below, keys, "inner").join(bounds.select(*keys, *[n for n, _, _ in ranks]), keys)
    picks = []
    for name, _, i in ranks:
        local = F.col(name) - F.col(f"_below{i}")
        hit = (F.col("_start") <= local) & (local < F.col("_end")) & (F.col("_i") == F.lit(i))
        picks.append(F.max(F.when(hit, F.col("_v"))).alias(f"_x{name}"))
    chosen = located.groupBy(*keys).agg(*picks)
    out = groups.select(*keys, "_n").join(chosen, keys, "left").join(
        bounds.select(*keys, *[n for n, _, _ in ranks]), keys, "left"
    )
    results = []
    for i, (p, alias) in enumerate(zip(probs, names)):
        pos = (F.col("_n") - 1).cast("double") * F.lit(p)
        lo_v, hi_v = F.col(f"_x_lo{i}"), F.col(f"_x_hi{i}")
        lo_r, hi_r = F.col(f"_lo{i}").cast("double"), F.col(f"_hi{i}").cast("double")
        value = F.when(F.col(f"_hi{i}") == F.col(f"_lo{i}"), lo_v).otherwise(
            (hi_r - pos) * lo_v + (pos - lo_r) * hi_v
        )
        missed = F.raise_error(F.lit("a quantile lies outside its sketched bracket")).cast("double")
        results.append(F.when(F.col("_n") > 0, F.coalesce(value, missed)).alias(alias))
    return out.select(*keys, *results)


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Rows per group and distinct value, as _count; persisted, since it is far smaller than df."""
    return keep(df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_count")))


def grouped_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    percentile_max_group: int = PERCENTILE_MAX_GROUP,
    max_broadcast_rows: int | None = BROADCAST_MAX_ROWS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Exact grouped quantiles, by percentile when every group provably fits a task, else in two passes.

    The rows are counted per distinct value first, so df is read once.
    percentile then holds one entry per distinct value of a group, however many
    rows share it: up to percentile_max_group entries that is safe and fastest.
    Above it, exact_quantiles keeps memory per group bounded. counts is the
    value_counts of the same rows, where the caller has them already.
    """
    keys = list(group_cols)
    if counts is None:
        counts = value_counts(df, keys, value_col)
    largest = counts.count()  # no group has more values than all groups together
    if largest > percentile_max_group:
        largest = counts.groupBy(*keys).agg(F.count("*").alias("_n")).agg(F.max("_n")).first()[0]
    if largest > percentile_max_group:
        return exact_quantiles(df, keys, value_col, probabilities, names, max_broadcast_rows=max_broadcast_rows)
    q = F.percentile(value_col, F.array(*[F.lit(float(p)) for p in probabilities]), F.col("_count"))
    return counts.groupBy(*keys).agg(q.alias("_q")).select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
