"""Time buckets and epoch milliseconds, independent of the session time zone.

Post times are wall-clock UTC. They are kept as ``TIMESTAMP_NTZ`` or as text, so
neither conversion below depends on ``spark.sql.session.timeZone``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T



def epoch_millis(ts: Column, dtype: T.DataType) -> Column:
    """Milliseconds since 1970-01-01 UTC for a timestamp column of type ``dtype``."""
    if isinstance(dtype, T.TimestampNTZType):
        # Days since the epoch plus the wall-clock time of day, field by field:
        # no step converts through a zone, so DST gaps of the session zone
        # cannot shift the result.
        return (F.unix_date(ts.cast("date")).cast("bigint") * F.lit(86_400_000)
                + F.hour(ts).cast("bigint") * F.lit(3_600_000)
                + F.minute(ts).cast("bigint") * F.lit(60_000)
                + F.floor(F.date_part(F.lit("SECOND"), ts) * F.lit(1000)).cast("bigint"))
    if isinstance(dtype, T.TimestampType):
        return F.unix_millis(ts)
    raise TypeError(f"not a timestamp type: {dtype}")


def month_bucket(ts: Column, dtype: T.DataType) -> Column:
    """First day of the timestamp's month (UTC) as ``yyyy-MM-01`` text.

    Goes through a DATE and its ISO text, never through a zone-aware format.
    """
    if isinstance(dtype, T.TimestampNTZType):
        day = ts.cast("date")
    elif isinstance(dtype, T.TimestampType):
        day = F.date_from_unix_date(F.floor(F.unix_millis(ts) / F.lit(86_400_000)).cast("int"))
    else:
        raise TypeError(f"not a timestamp type: {dtype}")
    return F.trunc(day, "month").cast("string")


def month_of_text(text: Column) -> Column:
    """``yyyy-MM-01`` taken from timestamp text that starts ``yyyy-MM``."""
    return F.concat(text.substr(1, 7), F.lit("-01"))
