"""Refreshed tables, waits and expert ranks against plain Python."""

import datetime
import math
import os
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tagpulse.operators.activity import tag_month_stats
from tagpulse.operators.answerer_rank import answerer_rank, helps
from tagpulse.operators.latency import unanswered_wait_by_tag
from tagpulse.plans import catalog
from tagpulse.plans.delivery_refresh import STATS, read_refreshed, take_deliveries
from tagpulse.plans.ingest_job import new_load
from tagpulse.schema import ANSWER_SCHEMA, QUESTION_SCHEMA
from tagpulse.sources.tables import questions_from_posts, read_table


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def current(deliveries):
    """The latest version of each question, with a window instead of a merge."""
    latest = deliveries.groupBy("qid").agg(F.max_by("arrival", F.struct("delivery", "arrival")).alias("arrival"))
    return deliveries.join(latest, ["qid", "arrival"], "left_semi")


def test_deliveries_in_any_order_with_repeats_and_a_stop(spark, data_root, scratch):
    deliveries = read_table(spark, os.path.join(data_root, "sf0.001"), "question_deliveries").cache()
    want = rows(tag_month_stats(questions_from_posts(current(deliveries))))
    assert rows(catalog.delivery_refresh_job(spark, os.path.join(data_root, "sf0.001"))) == want
    folder = f"{scratch}/tables"
    take_deliveries(spark, deliveries.filter("delivery in (3, 5)"), folder)
    # A run that stopped after its question table.
    deliveries.write.parquet(f"{new_load(folder)}/questions")
    for some in ("delivery > 5", "delivery = 3", "delivery <= 4"):
        take_deliveries(spark, deliveries.filter(some), folder)
    questions, stats = read_refreshed(spark, folder)
    assert rows(stats) == want and rows(questions) == rows(current(deliveries).select(questions.columns))
    assert rows(take_deliveries(spark, deliveries.limit(0), folder)) == want and STATS in stats.inputFiles()[0]


def test_waits_count_open_questions(spark):
    pick, until = random.Random(3), 10 ** 9
    asked = [(q, pick.choice((0, 1)), None, 1, tag, "2020-01-01", pick.randrange(10 ** 8), None) for q in range(300) for tag in {"a", pick.choice("bcd")}]
    given = [(1000 + i, pick.randrange(300), "2020-01-01", pick.choice((10 ** 7, 10 ** 8, pick.randrange(10 ** 9))), 1) for i in range(250)]
    got = {r["tag"]: tuple(r)[1:] for r in unanswered_wait_by_tag(
        spark.createDataFrame(asked + asked[:50], QUESTION_SCHEMA), spark.createDataFrame(given * 2, ANSWER_SCHEMA), F.lit(until)).collect()}
    first, begun, waits = {}, {}, defaultdict(list)
    for _, parent, _, ms, _ in given:
        first[parent] = min(ms, first.get(parent, ms))
    for question, declared, _, _, tag, _, ms, _ in asked:
        begun[question, tag] = (ms, declared)
    for (question, tag), (ms, declared) in begun.items():
        over = declared > 0 and question in first
        waits[tag].append((first[question] - ms if over else until - ms, over))
    assert got.keys() == waits.keys()
    for tag, all_waits in waits.items():
        share, median, after_day = 1.0, None, 1.0
        for length in sorted({ms for ms, over in all_waits if over}):
            share *= 1 - sum(w == (length, True) for w in all_waits) / sum(ms >= length for ms, _ in all_waits)
            median = length if median is None and share <= 0.5 + 1e-9 else median
            after_day = share if length <= 86_400_000 else after_day
        assert got[tag][:3] == (len(all_waits), sum(not over for _, over in all_waits), median)
        assert math.isclose(got[tag][3], after_day, abs_tol=1e-9)


def test_waits_of_odd_rows(spark):
    # (question, declared answers, tag, asked); all other columns play no part.
    asked = [(1, 1, "a", 100), (1, 0, "a", 400), (2, 0, "a", 0), (None, 1, "a", 200), (3, 1, "a", None), (4, 1, None, 0), (5, None, "a", 300),
             (6, 1, "b", None), (7, 2, "", 700), (8, 1, "c", 2000)]
    questions = spark.createDataFrame([(q, n, None, 1, tag, None, ms, None) for q, n, tag, ms in asked], QUESTION_SCHEMA)
    given = [(20, 1, 600), (21, 1, None), (22, 2, 50), (23, None, 250), (24, 3, 90), (25, 4, 10), (26, 5, 310), (27, 7, 650), (28, 8, None)]
    answers = spark.createDataFrame([(a, q, None, ms, None) for a, q, ms in given], ANSWER_SCHEMA)
    # Without question, tag or time asked nothing ends a wait; without tag or time it does not count at all.
    assert rows(unanswered_wait_by_tag(questions, answers, F.lit(1000))) == [("", 1, 0, -50, 0.0), ("a", 4, 3, None, 0.75), ("c", 1, 1, None, 1.0)]
    assert rows(unanswered_wait_by_tag(questions.limit(0), answers, F.lit(1000))) == []
    assert rows(unanswered_wait_by_tag(questions, answers.limit(0), F.lit(None).cast("bigint"))) == []


def test_waits_are_joined_and_shuffled_once(spark, data_root):
    # Adaptive plans leave out parts that have not run; at size no side of these joins is broadcast.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        plan = catalog.unanswered_wait_by_tag(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
    shuffles = Counter(re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"^(?!.*ReusedExchange).*Exchange hashpartitioning\((.*?), \d+\)", plan, re.M))
    assert [shuffles[keys] for keys in ("qid, tag", "qid", "tag, ms")] == [1, 1, 1]


def test_ranks_solve_their_equation(spark):
    pick = random.Random(4)
    pairs = Counter((a, b) for a, b in ((pick.randrange(40), pick.randrange(10, 60)) for _ in range(300)) if a != b)
    got = {r["userId"]: (r["answerCount"], r["score"]) for r in answerer_rank(
        spark.createDataFrame([(a, b, n) for (a, b), n in pairs.items()], "asker bigint, answerer bigint, n bigint")).collect()}
    users, given = {u for pair in pairs for u in pair}, Counter()
    for (a, _), n in pairs.items():
        given[a] += n
    score = dict.fromkeys(users, 1 / len(users))
    for _ in range(200):
        idle = sum(s for u, s in score.items() if not given[u])
        score = {u: 0.15 / len(users) + 0.85 * (idle / len(users) + sum(score[a] * n / given[a] for (a, b), n in pairs.items() if b == u)) for u in users}
    assert got.keys() == users
    assert all(math.isclose(got[u][1], score[u], rel_tol=1e-3) and got[u][0] == sum(n for (_, b), n in pairs.items() if b == u) for u in users)
    assert answerer_rank(spark.createDataFrame([], "asker bigint, answerer bigint, n bigint")).count() == 0


def test_help_is_counted_once(spark):
    day = datetime.datetime(2020, 1, 1)
    questions = spark.createDataFrame([(1, 2, 7), (1, 2, 7), (2, 0, 7), (3, 1, None)], "qid bigint, answer_count bigint, owner_user_id bigint")
    answers = spark.createDataFrame([(10, 1, day, 8), (10, 1, day, 8), (11, 1, day, 7), (12, 2, day, 8), (13, 3, day, 8), (14, 1, day, 8)],
                                    "aid bigint, parent_id bigint, creation_date timestamp_ntz, owner_user_id bigint")
    assert rows(helps(questions, answers)) == [(7, 8, 2)]
