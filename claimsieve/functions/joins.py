"""Joins against small derived tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 200_000
# Rows can hold free text of any length, so their bytes are bounded too.
BROADCAST_MAX_BYTES = 64 << 20

# Tables persisted for later steps, until release_statistics is called.
_PERSISTED: list[DataFrame] = []


def keep(df: DataFrame) -> DataFrame:
    """Persist a table that several later steps read, until release_statistics is called."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    _PERSISTED.append(kept)
    return kept


def broadcast_if_small(df: DataFrame, max_rows: int | None = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return df hinted for broadcast when it holds at most max_rows rows and BROADCAST_MAX_BYTES.

    The table is persisted before it is counted, so the join reads the same
    computed rows instead of recomputing them. Beyond the limit no hint is
    given: Spark still broadcasts when the persisted table's measured size is
    under spark.sql.autoBroadcastJoinThreshold, and otherwise plans a shuffle
    join, where adaptive execution splits skewed keys. max_rows=None skips the
    check and the persisting. Use it for tables of statistics, not for ones as
    large as a registry.
    """
    if max_rows is None:
        return df
    kept = keep(df)
    texts = [F.octet_length(name) for name, kind in kept.dtypes if kind == "string"]
    row_bytes = sum((F.coalesce(size, F.lit(0)) for size in texts), F.lit(8 * len(kept.columns)))
    rows, size = kept.agg(F.count("*"), F.sum(row_bytes)).first()
    if rows <= max_rows and (size or 0) <= BROADCAST_MAX_BYTES:
        return F.broadcast(kept)
    return kept


def spread_nulls(key: str, *others: str) -> Column:
    """A text join key whose NULLs become values that match nothing and differ by the other columns.

    An outer join by shuffle sends all NULL keys to one task; these it spreads.
    Keys of other types are compared as text.
    """
    unmatched = F.concat(F.lit("\u0000"), F.xxhash64(*others).cast("string"))
    return F.coalesce(F.col(key).cast("string"), unmatched)


def release_statistics() -> int:
    """Unpersist every table that keep or the size checks persisted; returns how many.

    Call it once the actions that use those tables have run, for example
    between jobs of a long-running session; later actions on DataFrames built
    before the call recompute the tables.
    """
    released = len(_PERSISTED)
    while _PERSISTED:
        _PERSISTED.pop().unpersist()
    return released


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a large table to a derived small one, broadcasting it when it is small."""
    return big.join(broadcast_if_small(small, max_rows), on=on, how=how)
