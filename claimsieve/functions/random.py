"""Repeatable random draws hashed from a seed, a salt and row values.

F.rand depends on how rows are partitioned; a hash of the row itself gives
the same draw for the same row on any cluster layout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform_draw(seed: int, salt: str, *cols: str | Column) -> Column:
    """A uniform double in [0, 1) fixed by seed, salt and the given columns."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *exprs)
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def normal_draw(seed: int, salt: str, *cols: str | Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two uniform draws."""
    u1 = F.lit(1.0) - uniform_draw(seed, salt + ":u1", *cols)
    u2 = uniform_draw(seed, salt + ":u2", *cols)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
