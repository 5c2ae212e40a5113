"""Date arithmetic shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def whole_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, floored (a partial day does not count)."""
    return F.floor(F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_DAY)).cast("long")
