"""Approximate analyses against exact answers, and exact quantiles against brute force."""

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from tagpulse.operators.order_stats import exact_quantiles, top_k_per_group
from tagpulse.plans import catalog


def _delays_by_tag(spark, folder):
    by_tag = defaultdict(list)
    for r in catalog.time_to_first_answer(spark, folder).collect():
        by_tag[r.tag].append(r.timeMs)
    return by_tag


def test_exact_percentiles_by_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    by_tag = _delays_by_tag(spark, folder)
    got = {r.tag: r for r in catalog.first_answer_time_percentiles(spark, folder).collect()}
    assert set(got) == set(by_tag)
    for tag, values in by_tag.items():
        values.sort()
        n = len(values)
        assert got[tag].n == n
        assert got[tag].medianMs == values[math.ceil(n * 5 / 10) - 1]
        assert got[tag].p90Ms == values[math.ceil(n * 9 / 10) - 1]


def test_approx_quantiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    by_tag = _delays_by_tag(spark, folder)
    got = {r.tag: r for r in catalog.approx_first_answer_time_quantiles(spark, folder).collect()}
    assert set(got) == set(by_tag)
    for tag, values in by_tag.items():
        n = len(values)
        assert got[tag].n == n
        for p, v in ((0.5, got[tag].medianMs), (0.9, got[tag].p90Ms)):
            assert v in values
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - p * n) <= 0.01 * n + 1


def test_approx_answerers_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r.tag: r.countAgg for r in catalog.answerers_by_tag(spark, folder).collect()}
    approx = {r.tag: r.approxCountAgg for r in catalog.approx_answerers_by_tag(spark, folder).collect()}
    assert set(exact) == set(approx)
    for tag, n in exact.items():
        assert abs(approx[tag] - n) <= 0.05 * n


def test_exact_quantiles_split_a_hot_group(spark):
    # One group holds most rows and many equal values; every rank must still be exact.
    rows = [("hot", i % 37, i) for i in range(3000)] + [("cold", i, i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, v bigint, id bigint")
    got = {r.g: r for r in exact_quantiles(df, "g", "v", ["id"], {"p50": 0.5, "p99": 0.99, "p01": 0.01},
                                           chunks=16).collect()}
    for g in ("hot", "cold"):
        values = sorted(v for gg, v, _ in rows if gg == g)
        n = len(values)
        assert got[g].n == n
        assert got[g].p50 == values[math.ceil(n * 0.5) - 1]
        assert got[g].p99 == values[math.ceil(n * 99 / 100) - 1]
        assert got[g].p01 == values[math.ceil(n * 1 / 100) - 1]


def test_top_k_is_exact_with_ties(spark):
    rows = [("t", u, c) for u, c in [(1, 5), (2, 5), (3, 4), (4, 9), (5, 1)]] + [("s", 9, 1)]
    df = spark.createDataFrame(rows, "tag string, user bigint, n bigint")
    got = top_k_per_group(df, ["tag"], [F.desc("n"), F.asc("user")], 3).select("tag", "rank", "user").collect()
    assert sorted(tuple(r) for r in got) == [("s", 1, 9), ("t", 1, 4), ("t", 2, 1), ("t", 3, 2)]
