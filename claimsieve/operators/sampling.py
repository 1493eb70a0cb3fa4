"""Seeded samples of an exact size, the same for the same seed on any partitioning.

Copies of identical rows are numbered, and every row gets a 64-bit hash of the
seed, its values and its number, so each copy is a candidate of its own. Only
rows that really repeat are moved for the numbering. A
sample of size n is the n rows first in hash order: rows are counted per hash
bucket, buckets wholly below the cut-off are kept, and only the one boundary
bucket is ranked, so no task ever sorts the whole table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.joins import broadcast_if_small, keep

# The top bits of the row hash used as bucket number.
BUCKET_BITS = 20


COPY = "_copy"

# Hashes of repeated rows up to which they are broadcast, so that the other rows stay where they are.
BROADCAST_MAX_KEYS = 4_000_000


def number_copies(df: DataFrame) -> DataFrame:
    """df with a column _copy that numbers identical rows from 1.

    Which copy gets which number makes no difference, so results that use the
    number are the same on any partitioning. Row hashes are counted first, and
    only rows whose hash repeats are numbered. They are numbered within each
    partition they lie in, from where the partitions before it end, so a row
    with millions of copies is not brought into one task.
    """
    keyed = df.withColumn("_key", F.xxhash64(*df.columns))
    repeated = keyed.groupBy("_key").count().where("count > 1").select("_key")
    repeated = broadcast_if_small(repeated, max_rows=BROADCAST_MAX_KEYS)
    if repeated.isEmpty():
        return df.withColumn(COPY, F.lit(1).cast("long"))
    single = keyed.join(repeated, "_key", "left_anti").withColumn(COPY, F.lit(1).cast("long"))
    copies = keep(keyed.join(repeated, "_key", "left_semi").withColumn("_part", F.spark_partition_id()))
    counts = copies.groupBy("_key", "_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_key").orderBy("_part")) - F.col("_n")
    place = F.row_number().over(Window.partitionBy("_key", "_part").orderBy(F.lit(0)))
    copies = copies.withColumn("_place", place).join(counts.select("_key", "_part", before.alias("_before")), ["_key", "_part"])
    copies = copies.withColumn(COPY, F.col("_before") + F.col("_place"))
    return single.select(*df.columns, COPY).unionByName(copies.select(*df.columns, COPY))


def row_hash(numbered: DataFrame, seed: int, salt: str = "sample") -> Column:
    """A 64-bit hash of the seed, a salt and every column of the row, its copy number included."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) for c in numbered.columns])


def sample_size(df: DataFrame, n: int | None = None, fraction: float | None = None) -> int:
    """n, or round(fraction * rows), capped at the row count."""
    if (n is None) == (fraction is None):
        raise ValueError("give exactly one of n and fraction")
    total = df.count()
    size = int(n) if n is not None else int(math.floor(float(fraction) * total + 0.5))
    return max(0, min(size, total))


def mark_sample(
    df: DataFrame, size: int, seed: int = 42, salt: str = "sample", flag: str = "_chosen"
) -> DataFrame:
    """df with a boolean column flag that is true on exactly size rows, chosen by hash order."""
    cols = list(df.columns)
    if size <= 0:
        return df.withColumn(flag, F.lit(False))
    numbered = number_copies(df)
    keyed = numbered.withColumn("_h", row_hash(numbered, seed, salt))
    order = [F.col("_h"), *[F.col(c).asc_nulls_first() for c in cols], F.col(COPY)]
    bucket = F.shiftright(F.col("_h"), 64 - BUCKET_BITS)
    keyed = keyed.withColumn("_bucket", bucket)
    counts = keyed.groupBy("_bucket").agg(F.count("*").alias("_n"))
    running = counts.select(
        "_bucket",
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        "_n",
    )
    boundary = running.where(F.col("_cum") >= F.lit(int(size))).orderBy("_bucket").first()
    if boundary is None:
        return df.withColumn(flag, F.lit(True))
    cut, before = boundary["_bucket"], boundary["_cum"] - boundary["_n"]
    inside = keyed.where(F.col("_bucket") != F.lit(cut)).select(
        *cols, (F.col("_bucket") < F.lit(cut)).alias(flag)
    )
    # Persisted, since it is tiny and finding it takes a pass over the whole table.
    edge = keep(
        keyed.where(F.col("_bucket") == F.lit(cut)).select(
            *cols,
            (F.row_number().over(Window.orderBy(*order)) <= F.lit(int(size - before))).alias(flag),
        )
    )
    return inside.unionByName(edge)


def sample_exact(
    df: DataFrame, n: int | None = None, fraction: float | None = None, seed: int = 42
) -> DataFrame:
    """Exactly n (or round(fraction * rows)) rows without replacement, columns unchanged."""
    size = sample_size(df, n, fraction)
    return mark_sample(df, size, seed).where(F.col("_chosen")).select(*df.columns)


def audit_sample_flagged(scored: DataFrame, n: int = 50, seed: int = 42) -> DataFrame:
    """Up to n flagged claims per combination of reasons, chosen by a seeded hash.

    The filter on row_number lets Spark keep only the first n rows of each
    group in every task before the shuffle, so a large group moves n rows
    per task, not all of its rows.
    """
    from claimsieve.operators.reports import FLAGGED_CLAIM_COLUMNS

    cols = list(FLAGGED_CLAIM_COLUMNS)
    flagged = keep(scored.where(F.col("is_flagged")).select(*cols))  # read several times below
    numbered = number_copies(flagged)
    keyed = numbered.withColumn("_h", row_hash(numbered, seed, "audit"))
    w = Window.partitionBy("flag_reasons").orderBy(
        "_h", *[F.col(c).asc_nulls_first() for c in cols], COPY
    )
    return keyed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= int(n)).select(*cols)
