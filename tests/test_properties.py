"""Randomized checks of the scalar rules and of the series invariants."""

import random

from pyspark.sql import functions as F

from tagpulse import schema as S
from tagpulse.functions import spell_duration, tag_array
from tagpulse.operators import activity, trends
from tests.strict_dump_rules import cut_tags

UNITS = [("week", 604_800_000), ("day", 86_400_000), ("hour", 3_600_000),
         ("minute", 60_000), ("second", 1_000), ("millisecond", 1)]


def spelled(ms):
    if ms is None:
        return None
    sign, rest, parts = (-1 if ms < 0 else 1), abs(ms), []
    for name, size in UNITS:
        amount, rest = divmod(rest, size)
        if amount:
            n = sign * amount
            parts.append(f"{n} {name}" + ("" if n == 1 else "s"))
    if not parts:
        return "0 milliseconds"
    return parts[0] if len(parts) == 1 else ", ".join(parts[:-1]) + " and " + parts[-1]


def test_tag_cutting_matches_the_rule_on_random_text(spark):
    # Random text made up for the test, dense in the characters the rule cares about.
    rng = random.Random(7)
    alphabet = ["<", ">", "<", ">", "|", "a", "b", " ", "é", "\n", "><"]
    values = [None, ""] + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 9))) for _ in range(600)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: r.a for r in df.select("i", tag_array(F.col("t")).alias("a")).collect()}
    for i, v in enumerate(values):
        assert got[i] == cut_tags(v), repr(v)


def test_duration_text_matches_the_rule_on_random_values(spark):
    rng = random.Random(11)
    values = [0, 1, -1, 2 ** 63 - 1, -(2 ** 63) + 1, None]
    values += [rng.randint(-10 ** 12, 10 ** 12) for _ in range(400)]
    values += [rng.choice([1, -1]) * rng.choice([1000, 60_000, 3_600_000, 86_400_000]) * rng.randint(0, 40)
               for _ in range(200)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, ms bigint")
    got = {r.i: r.t for r in df.select("i", spell_duration(F.col("ms")).alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == spelled(v), v


def _random_questions(spark, seed, n=300):
    rng = random.Random(seed)
    tags = ["a", "b", "c", "Ab", " a", "ü"]
    months = [f"20{y:02d}-{m:02d}-01" for y in (10, 11) for m in range(1, 13)]
    rows = [(rng.randint(1, 120), rng.randint(0, 3), rng.choice([None, rng.randint(1, 9)]),
             rng.randint(0, 50), rng.choice(tags), rng.choice(months), 0, None) for _ in range(n)]
    return spark.createDataFrame(rows, S.QUESTION_SCHEMA)


def test_gap_filling_invariants(spark):
    stats = activity.tag_month_stats(_random_questions(spark, 3))
    filled = trends.fill_month_gaps(stats)
    tags = stats.select("tag").distinct().count()
    months = trends.month_calendar(stats).count()
    assert filled.count() == tags * months
    sums = [F.sum(m).alias(m) for m in S.MEASURES]
    assert filled.agg(*sums).first() == stats.agg(*sums).first()
    assert sorted(map(tuple, trends.fill_month_gaps(filled).collect())) == sorted(map(tuple, filled.collect()))
    bad = filled.filter(F.col(S.QUESTION_WITH_ANSWER_COUNT) + F.col(S.QUESTION_WITHOUT_ANSWER_COUNT)
                        != F.col(S.QUESTION_COUNT))
    assert bad.count() == 0


def test_merge_laws(spark):
    q = _random_questions(spark, 5)
    a = activity.tag_month_stats(q.filter("qid % 3 = 0"))
    b = activity.tag_month_stats(q.filter("qid % 3 = 1"))
    c = activity.tag_month_stats(q.filter("qid % 3 = 2"))
    merge = activity.merge_tag_month_stats

    def rows(df):
        return sorted(map(tuple, df.collect()))

    whole = rows(activity.tag_month_stats(q))
    assert rows(merge(a, b, c)) == whole
    assert rows(merge(merge(a, b), c)) == rows(merge(a, merge(b, c))) == rows(merge(c, b, a))


def test_shares_sum_to_about_one_hundred(spark):
    filled = trends.fill_month_gaps(activity.tag_month_stats(_random_questions(spark, 9)))
    per_month = trends.month_shares(filled).groupBy("month").agg(F.sum("questions").alias("s"))
    for r in per_month.collect():
        assert r.s is None or abs(r.s - 100.0) < 0.05 * 6
