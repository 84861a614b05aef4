"""Scalar Column expressions (tag cutting, durations, percentages, time buckets).

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from tagpulse.functions.durations import spell_duration
from tagpulse.functions.percent import pct
from tagpulse.functions.tags import tag_array
from tagpulse.functions.time import epoch_millis, month_bucket

__all__ = ["spell_duration", "pct", "tag_array", "epoch_millis", "month_bucket"]
