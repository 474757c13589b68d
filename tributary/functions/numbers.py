"""Sums of whole numbers that neither wrap nor fail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOW = 2**32 - 1


def whole_sum(value: Column | str, over=None) -> Column:
    """The sum of 64-bit numbers, null if it needs more than 64 bits; nulls count as 0.

    Upper and lower halves are summed on their own, so no step overflows.  ``over`` gives a running sum.
    """
    value = F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(0)).cast("bigint")
    high, low = F.sum(F.shiftright(value, 32)), F.sum(value.bitwiseAND(F.lit(_LOW)))
    if over is not None:
        high, low = high.over(over), low.over(over)
    return F.try_add(F.try_multiply(high + F.shiftright(low, 32), F.lit(_LOW + 1)), low.bitwiseAND(F.lit(_LOW)))
