"""Revisions, histories, periods and turning points against plain versions."""

import itertools
import math
import os
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tagpulse import schema as S
from tagpulse.operators.activity import tag_month_stats
from tagpulse.operators.change_points import CUT_COST, tag_change_points
from tagpulse.operators.revisions import published_figure_revisions
from tagpulse.operators.tag_spellings import tag_spelling_losses
from tagpulse.plans import catalog
from tagpulse.plans.answerer_summaries import answerers_in_periods, take_answers
from tagpulse.plans.ingest_job import new_load
from tagpulse.plans.question_history import STATE_COLUMNS, questions_as_of, take_into_history
from tagpulse.sources.tables import answers_from_posts, questions_from_posts, read_table


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def current(deliveries, delivery):
    """The question table after a delivery, from all rows up to it."""
    state = F.struct("delivery", "arrival", *STATE_COLUMNS)
    return deliveries.filter(F.col("delivery") <= delivery).groupBy("qid").agg(F.max(state).alias("row")).select("qid", "row.*")


def test_revisions_are_the_differences_of_whole_figures(spark, data_root):
    deliveries = read_table(spark, os.path.join(data_root, "sf0.001"), "question_deliveries").cache()
    numbers = sorted(r[0] for r in deliveries.select("delivery").distinct().collect())
    want, before = [], {}
    for number in numbers:
        stats = tag_month_stats(questions_from_posts(current(deliveries, number))).collect()
        after = {(r[S.TAG], r[S.MONTH], m): r[m] for r in stats for m in S.MEASURES}
        want += [(number, *key, value, after.get(key, 0)) for key, value in before.items() if after.get(key, 0) != value]
        before = after
    assert rows(published_figure_revisions(deliveries)) == sorted(want, key=repr) and want
    assert published_figure_revisions(deliveries.filter(F.col("delivery") == numbers[0])).count() == 0


def test_history_in_any_order_with_repeats_and_a_stop(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    deliveries = read_table(spark, folder, "question_deliveries").cache()
    want = rows(catalog.question_history_job(spark, folder))
    # A run that stopped after its states.
    deliveries.limit(5).write.parquet(f"{new_load(scratch)}/states")
    for some in ("delivery in (3, 5)", "delivery > 5", "delivery = 3", "delivery <= 4"):
        history = take_into_history(spark, deliveries.filter(some), scratch)
    assert rows(history) == want
    for number in (1, 4, 99):
        assert rows(questions_as_of(history, number)) == rows(current(deliveries, number).select("qid", *STATE_COLUMNS))


def test_answerers_of_any_period_from_merged_summaries(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    questions = questions_from_posts(read_table(spark, folder, "question_posts"))
    answers = answers_from_posts(read_table(spark, folder, "answer_posts"))
    for some in (F.col(S.AID) % 2 == 0, F.col(S.AID) % 3 == 0, F.col(S.AID) % 2 == 1):
        summaries = take_answers(spark, questions, answers.filter(some), f"{scratch}/summaries")
    got = {(r["tag"], r["toMonth"]): (r["fromMonth"], r["answererCount"]) for r in answerers_in_periods(summaries).collect()}
    pairs = (questions.filter(f"{S.ANSWER_COUNT} > 0").select(S.QID, S.TAG)
             .join(answers.filter(f"{S.A_OWNER} is not null").select(F.col(S.PARENT_ID).alias(S.QID), S.MONTH, S.A_OWNER), S.QID).distinct().collect())
    number = lambda month: int(month[:4]) * 12 + int(month[5:7]) - 1
    text = lambda n: f"{n // 12:04d}-{n % 12 + 1:02d}-01"
    last, users = max(number(r[S.MONTH]) for r in pairs), defaultdict(set)
    for r in pairs:
        for end in range(number(r[S.MONTH]), min(number(r[S.MONTH]) + 11, last) + 1):
            users[r[S.TAG], text(end)].add(r[S.A_OWNER])
    assert got.keys() == users.keys()
    assert all(got[key][0] == text(number(key[1]) - 11) and abs(got[key][1] - len(some)) <= 0.05 * len(some) for key, some in users.items())


def test_turning_points_cost_least_of_all_ways_to_cut(spark):
    pick, months = random.Random(5), [f"2020-{m:02d}-01" for m in (1, 2, 3, 5, 6, 7, 8, 11)]
    level = {tag: [pick.choice((0, 5, 40, 90)) for _ in range(3)] for tag in "abcdefghijkl"}
    series = {(tag, m): pick.choice((own[i // 3], own[i // 3] + 3)) for tag, own in level.items() for i, m in enumerate(months)}
    series |= {("steady", m): 200 for m in months} | {("late", months[-1]): 50}
    table = spark.createDataFrame([(*key, n) for key, n in series.items()] + [("a", None, 7)], "tag string, month string, questionCount bigint")
    got = defaultdict(list)
    for r in sorted(tag_change_points(table).collect()):
        got[r["tag"]].append(tuple(r)[1:])
    site = Counter()
    for (_, m), n in series.items():
        site[m] += n

    def runs(tag, cuts):
        for a, b in itertools.pairwise((0, *cuts, len(months))):
            own, of = sum(series.get((tag, m), 0) for m in months[a:b]), sum(site[m] for m in months[a:b])
            yield months[a], months[b - 1], own, 100 * own / of

    def cost(found):
        return sum(-2 * own * math.log(share / 100) if own else 0 for *_, own, share in found) + CUT_COST * (len(found) - 1)

    ways = [cuts for n in range(len(months)) for cuts in itertools.combinations(range(1, len(months)), n)]
    asked = {tag for (tag, _), n in series.items() if n}
    assert got.keys() == asked
    for tag in asked:
        best = min((list(runs(tag, cuts)) for cuts in ways), key=cost)
        assert [r[:3] for r in got[tag]] == [r[:3] for r in best]
        assert all(math.isclose(a[3], b[3]) for a, b in zip(got[tag], best))
    assert len(got["late"]) == 2 and max(map(len, got.values())) > 2
    assert tag_change_points(table.limit(0)).count() == 0


def test_spellings_of_a_tag(spark):
    tags = [(1, "sql"), (1, "SQL"), (2, "Sql"), (3, "\u2003sql\u00a0"), (3, "java|sql"), (4, "java"), (5, "| |"), (6, "c sharp")]
    questions = spark.createDataFrame(tags + tags, "qid bigint, tag string")
    assert rows(tag_spelling_losses(questions)) == [("java", 1, 2, 1, 2), ("sql", 1, 3, 2, 5)]
