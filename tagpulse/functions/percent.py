"""Percentages as reports show them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded half up to 2 decimals, in doubles, in that order.

    Null when ``whole`` is 0, so empty months and idle tags give null rates
    instead of failing under ANSI division rules. Dividing before scaling
    matters: 23/160 gives 14.37, while scaling first would give 14.38.
    """
    return F.round(F.try_divide(part, whole) * F.lit(100), 2)
