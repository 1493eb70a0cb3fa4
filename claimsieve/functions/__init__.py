"""Column expressions and small DataFrame helpers shared by the operators."""

from claimsieve.functions.columns import (
    amount_value,
    month_start,
    ratio_or_zero,
    sum_or_zero,
    week_start,
)
from claimsieve.functions.joins import broadcast_if_small, join_small
from claimsieve.functions.random import normal_draw, uniform_draw

__all__ = [
    "amount_value",
    "broadcast_if_small",
    "join_small",
    "month_start",
    "normal_draw",
    "ratio_or_zero",
    "sum_or_zero",
    "uniform_draw",
    "week_start",
]
