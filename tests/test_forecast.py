"""Forecasts against plain Python over made-up series, and their error on real-sized tables."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest

from tagpulse.operators.forecast import tag_forecast
from tagpulse.plans import catalog


def month_text(number):
    return f"{2000 + number // 12}-{number % 12 + 1:02d}-01"


def stats_of(spark, series):
    return spark.createDataFrame([(tag, month_text(m), n) for (tag, m), n in series.items()], "tag string, month string, questionCount bigint")


def plain_forecast(series, lo, end):
    """Expected questions per (tag, month) for the 12 months after ``end``."""
    site, tags = Counter(), {tag for tag, _ in series}
    for (_, m), n in series.items():
        site[m] += n
    years = (end - lo + 1) // 12
    whole = range(end - 12 * years + 1, end + 1)
    expected = {}
    for tag in tags:
        recent, before = (sum(series.get((tag, m), 0) for m in range(last - 11, last + 1)) for last in (end, end - 12))
        lasting = max(abs(recent - before) - 2 * math.sqrt(recent + before), 0) * (1 if recent > before else -1)
        level = (recent + 0.5 * lasting) / 12 if end - lo >= 23 else recent / min(12, end - lo + 1)
        for m in range(end + 1, end + 13):
            total = sum(site[k] for k in whole)
            season = 12 * sum(site[k] for k in whole if k % 12 == m % 12) / total if total else 1
            expected[tag, month_text(m)] = max(level, 0) * season
    return expected


@pytest.mark.parametrize("months", [50, 30, 13])
def test_forecast_equals_plain_python(spark, months):
    pick = random.Random(months)
    series = {(tag, m): pick.randrange(1, 40) for tag in "abcd" for m in range(7, 7 + months) if pick.random() < 0.8}
    series |= {("rising", m): 3 * m for m in range(7, 7 + months)} | {("fading", m): 1000 // m for m in range(7, 7 + months)}
    series |= {("a", 7): 5, ("a", 6 + months): 3, ("late", 6 + months): 9}
    got = defaultdict(dict)
    for r in tag_forecast(stats_of(spark, series)).collect():
        got[r["phase"]][r["tag"], r["month"]] = r["predicted"]
        known = {month_text(m): n for (tag, m), n in series.items() if tag == r["tag"]}
        assert r["questionCount"] == (known.get(r["month"], 0) if r["phase"] == "test" else None)
    for phase, end in (("test", 6 + months - 12), ("forecast", 6 + months)):
        want = plain_forecast(series, 7, end)
        assert got[phase].keys() == want.keys()
        assert all(math.isclose(got[phase][key], want[key], abs_tol=1e-9) for key in want)


def test_short_series_give_no_forecast(spark):
    assert tag_forecast(stats_of(spark, {("a", m): 1 for m in range(12)})).count() == 0
    assert tag_forecast(stats_of(spark, {("a", 1): 1}).limit(0)).count() == 0


def test_forecast_is_about_as_good_as_the_last_mean_or_better(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    filled = defaultdict(dict)
    for r in catalog.tag_month_stats_filled(spark, folder).select("tag", "month", "questionCount").collect():
        filled[r["tag"]][r["month"]] = r["questionCount"]
    error = plain = 0.0
    for r in catalog.tag_forecast(spark, folder).filter("phase = 'test'").collect():
        known = [n for _, n in sorted(filled[r["tag"]].items())]
        error += (r["predicted"] - r["questionCount"]) ** 2
        plain += (sum(known[-24:-12]) / 12 - r["questionCount"]) ** 2
    assert error <= 1.1 * plain
