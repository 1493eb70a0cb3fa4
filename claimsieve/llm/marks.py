"""A fixed number of marks that stand for a set of any size, small enough for every task.

A value is hashed to one of MARKS numbers. Tasks that test values against the
marks of a set keep every value in it and few others, so they can leave out
most rows before a shuffle whose join then decides exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27
MARKS = 1 << BITS
_PER_BUCKET = 32_768


def collect_marks(marked: DataFrame) -> np.ndarray:
    """The marks in the column mark as a bit map of 16 MB, fetched as 4,096 rows of 4 KB at most."""
    bucket, bit = F.floor(F.col("mark") / _PER_BUCKET), F.col("mark") % _PER_BUCKET
    bits = np.zeros((MARKS // _PER_BUCKET, _PER_BUCKET // 8), np.uint8)
    for row in marked.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits")).collect():
        bits[row["bucket"], : len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def is_marked(bits: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether each of the marks is set."""
    marks = marks.astype(np.int64)
    return bits[marks >> 3] >> (marks & 7).astype(np.uint8) & 1 == 1
