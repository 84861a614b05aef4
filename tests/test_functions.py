"""Tag cutting, duration text, percentages and UTC epoch milliseconds."""

import datetime

import pytest
from pyspark.sql import functions as F

from tagpulse.functions import epoch_millis, pct, spell_duration, tag_array
from tagpulse.schema import NO_TAG

TAG_CASES = [
    (None, [NO_TAG]),
    ("", [NO_TAG]),
    ("x", None),
    ("<a><b>", ["a", "b"]),
    ("<c#><c++>", ["c#", "c++"]),
    ("|a|b|", ["a|b"]),
    ("<>", [""]),
    ("<a><>", ["a"]),
    ("<><>", [NO_TAG]),
    ("<a><a>", ["a", "a"]),
    ("<><a>", ["", "a"]),
    ("< a><B>", [" a", "B"]),
    ("<añ><日本>", ["añ", "日本"]),
    ("<a><><>", ["a"]),
    ("<a\n><b>", ["a\n", "b"]),
    ("<a><b>\n", ["a", "b>"]),
]


@pytest.mark.parametrize("raw,expected", TAG_CASES)
def test_tag_array(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(tag_array(F.col("t")).alias("a")).first()["a"] == expected


DURATIONS = [
    (0, "0 milliseconds"),
    (1, "1 millisecond"),
    (5_400_000, "1 hour and 30 minutes"),
    (-3_600_000, "-1 hours"),
    (3_600_000, "1 hour"),
    (7_200_000, "2 hours"),
    (788_645_006, "1 week, 2 days, 3 hours, 4 minutes, 5 seconds and 6 milliseconds"),
    (2_592_000_000, "4 weeks and 2 days"),
    (-90_061_001, "-1 days, -1 hours, -1 minutes, -1 seconds and -1 milliseconds"),
    (604_800_000 * 1000, "1000 weeks"),
    (None, None),
]


@pytest.mark.parametrize("ms,text", DURATIONS)
def test_spell_duration(spark, ms, text):
    df = spark.createDataFrame([(ms,)], "ms bigint")
    assert df.select(spell_duration(F.col("ms")).alias("t")).first()["t"] == text


def test_pct_divides_then_scales_then_rounds(spark):
    df = spark.createDataFrame([(23, 160), (1, 0), (0, 0), (1, 3), (2, 3)], "x bigint, y bigint")
    got = [r[0] for r in df.select(pct(F.col("x"), F.col("y"))).collect()]
    assert got == [14.37, None, None, 33.33, 66.67]


def test_epoch_millis_ignores_session_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    # Includes a wall-clock time that falls in a daylight-saving gap of the
    # session zone, a summer-time date, and an instant just before 1970.
    values = [datetime.datetime(2011, 7, 2, 6, 15, 42, 308000), datetime.datetime(2019, 2, 27, 17, 4, 9, 81000),
              datetime.datetime(2018, 11, 4, 0, 30, 1, 999000), datetime.datetime(1969, 12, 31, 23, 59, 59, 1000)]
    df = spark.createDataFrame([(v,) for v in values], "ts timestamp_ntz")
    got = [r[0] for r in df.select(epoch_millis(F.col("ts"), df.schema["ts"].dataType)).collect()]
    utc = datetime.timezone.utc
    assert got == [int(v.replace(tzinfo=utc).timestamp() * 1000) for v in values]
    assert got[0] == 1309587342308


def test_month_bucket_at_month_edges_ignores_session_zone(spark):
    from tagpulse.functions import month_bucket
    values = [datetime.datetime(2018, 10, 31, 23, 59, 59, 999000), datetime.datetime(2018, 11, 1, 0, 0),
              datetime.datetime(2018, 11, 4, 0, 30)]
    df = spark.createDataFrame([(v,) for v in values], "ts timestamp_ntz")
    got = [r[0] for r in df.select(month_bucket(F.col("ts"), df.schema["ts"].dataType)).collect()]
    assert got == ["2018-10-01", "2018-11-01", "2018-11-01"]
