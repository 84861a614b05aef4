"""A small made-up site with every result worked out by hand."""

import datetime
import os

import pytest

from tagpulse.operators import trends
from tagpulse.plans import catalog

MINUTE = 60_000
NOV, DEC, JAN = "2020-11-01", "2020-12-01", "2021-01-01"


def _at(text):
    return datetime.datetime.fromisoformat(text)


# qid, title, tags, created, views, declared answers, accepted answer, owner, score
QUESTIONS = [
    (10, "a", "<ocean><tide>", _at("2020-11-05T08:00"), 40, 2, 101, 7, 0),
    (11, "b", "<ocean>", _at("2020-11-20T10:00"), 5, 0, None, 7, 0),
    (12, "c", "<tide>", _at("2021-01-03T00:00"), 12, 1, 105, None, 0),
    (13, "d", "<ocean><wind>", _at("2021-01-31T20:00"), 1, 4, 999, 8, 0),
]
# aid, question, created, owner, score
ANSWERS = [
    (101, 10, _at("2020-11-05T09:30"), 3, 0),
    (102, 10, _at("2020-11-05T08:30"), 4, 0),
    (105, 12, _at("2021-01-04T00:00"), 3, 0),
    (106, 13, _at("2021-01-31T22:00"), None, 0),
    (107, 11, _at("2020-11-20T09:00"), 4, 0),
    (108, 77, _at("2021-01-01T00:00"), 3, 0),
    (108, 77, _at("2021-01-01T00:00"), 3, 1),
]

EXPECTED = {
    "views_by_tag": [("ocean", 46), ("tide", 52), ("wind", 1)],
    "views_by_tag_month": [("ocean", NOV, 45), ("ocean", JAN, 1), ("tide", NOV, 40), ("tide", JAN, 12), ("wind", JAN, 1)],
    "questions_by_tag": [("ocean", 3), ("tide", 2), ("wind", 1)],
    "questions_by_tag_month": [("ocean", NOV, 2), ("ocean", JAN, 1), ("tide", NOV, 1), ("tide", JAN, 1), ("wind", JAN, 1)],
    "tag_uses_by_month": [(NOV, 3), (JAN, 3)],
    "answers_by_tag": [("ocean", 6), ("tide", 3), ("wind", 4)],
    "accepted_answers_by_tag": [("ocean", 2), ("tide", 2), ("wind", 1)],
    "avg_answers_by_tag": [("ocean", 2.0), ("tide", 1.5), ("wind", 4.0)],
    "answered_by_tag_month": [("ocean", NOV, 1), ("ocean", JAN, 1), ("tide", NOV, 1), ("tide", JAN, 1), ("wind", JAN, 1)],
    "tag_month_stats_filled": [
        ("ocean", NOV, 2, 2, 1, 1, 1, 45), ("ocean", DEC, 0, 0, 0, 0, 0, 0), ("ocean", JAN, 1, 4, 1, 0, 1, 1),
        ("tide", NOV, 1, 2, 1, 0, 1, 40), ("tide", DEC, 0, 0, 0, 0, 0, 0), ("tide", JAN, 1, 1, 1, 0, 1, 12),
        ("wind", NOV, 0, 0, 0, 0, 0, 0), ("wind", DEC, 0, 0, 0, 0, 0, 0), ("wind", JAN, 1, 4, 1, 0, 1, 1)],
    "tag_stats": [("ocean", 3, 6, 2, 1, 2, 46), ("tide", 2, 3, 2, 0, 2, 52), ("wind", 1, 4, 1, 0, 1, 1)],
    "tag_shares": [("ocean", 50.0, 66.67, 33.33, 66.67, 46.46), ("tide", 33.33, 100.0, 0.0, 100.0, 52.53), ("wind", 16.67, 100.0, 0.0, 100.0, 1.01)],
    "tag_count": [(3,)],
    "first_answer_time_by_tag": [
        ("ocean", 75.0 * MINUTE, 30 * MINUTE, "1 hour and 15 minutes", "30 minutes"),
        ("tide", 735.0 * MINUTE, 30 * MINUTE, "12 hours and 15 minutes", "30 minutes"),
        ("wind", 120.0 * MINUTE, 120 * MINUTE, "2 hours", "2 hours")],
    "first_answer_time_overall": [(348.0 * MINUTE, "5 hours and 48 minutes")],
    "accepted_answer_time_overall": [(540.0 * MINUTE, "9 hours")],
    "answers_by_tag_user": [("ocean", 3, 1), ("ocean", 4, 1), ("tide", 3, 2), ("tide", 4, 1)],
    "answerers_by_tag": [("ocean", 2), ("tide", 2)],
    "accepted_answers_by_tag_user": [("ocean", 3, 1), ("tide", 3, 2)],
    "experts_by_tag": [("ocean", 1), ("tide", 1)],
    "top_answerers_by_tag": [("ocean", 1, 3, 1), ("ocean", 2, 4, 1), ("tide", 1, 3, 2), ("tide", 2, 4, 1)],
    "top_experts_by_tag": [("ocean", 1, 3, 1), ("tide", 1, 3, 2)],
    "answerer_retention": [(NOV, 0, 2, 2, 100.0), (NOV, 1, 2, 0, 0.0), (NOV, 2, 2, 1, 50.0)],
    "related_tags": [("ocean", "tide", 1, 0.25), ("ocean", "wind", 1, 1 / 3)],
    "tag_trend_direction": [("ocean", None, None, None), ("tide", None, None, None), ("wind", None, None, None)],
    "tag_lifetimes": [("ocean", NOV, JAN, 2, 3), ("tide", NOV, JAN, 2, 2), ("wind", JAN, JAN, 1, 1)],
    "new_tags_by_month": [(NOV, 2), (JAN, 1)],
    "tag_month_ranks": [(NOV, "ocean", 1, 2), (NOV, "tide", 2, 1), (JAN, "ocean", 1, 1), (JAN, "tide", 2, 1), (JAN, "wind", 3, 1)],
    "orphan_answers": [(108, 77), (108, 77)],
    "accepted_answer_check": [(13, 999, "missing")],
    "answer_count_mismatch": [(11, 0, 1), (13, 4, 1)],
    "answers_before_question": [(107, 11, -60 * MINUTE)],
    "repeated_post_rows": [("answer_posts", 108, 2, 2)],
}


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("site"))
    spark.createDataFrame(QUESTIONS, "qid bigint, title string, tags string, creation_date timestamp_ntz, view_count bigint, answer_count bigint, "
                          "accepted_answer_id bigint, owner_user_id bigint, score int").write.parquet(os.path.join(folder, "question_posts.parquet"))
    spark.createDataFrame(ANSWERS, "aid bigint, parent_id bigint, creation_date timestamp_ntz, owner_user_id bigint, score int").write.parquet(
        os.path.join(folder, "answer_posts.parquet"))
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_worked_result(spark, site, name):
    assert sorted(map(tuple, getattr(catalog, name)(spark, site).collect())) == sorted(EXPECTED[name])


def _series(spark, counts):
    """A made-up filled series: {tag: questions of each month from October 2019 on}."""
    rows = [(tag, f"{2019 + (9 + i) // 12}-{(9 + i) % 12 + 1:02}-01", n) for tag, monthly in counts.items() for i, n in enumerate(monthly)]
    return spark.createDataFrame(rows, "tag string, month string, questionCount bigint")


def test_yearly_growth_compares_only_months_of_both_years(spark):
    rows = trends.tag_yearly_growth(_series(spark, {"fern": [4, 0, 4] + [9] * 9 + [2, 3, 5]})).orderBy("year").collect()
    assert [tuple(r) for r in rows] == [("fern", "2019", 8, 0, None, None, None), ("fern", "2020", 91, 3, 8, 2, 25.0)]


def test_trend_direction(spark):
    up, noise = [10, 20, 30, 40], [5, 5, 5, 5]
    down = [100 - a - b for a, b in zip(up, noise)]
    rows = {r[0]: r for r in trends.tag_trend_direction(_series(spark, {"up": up, "flat": noise, "down": down})).collect()}
    assert {tag: r["trend"] for tag, r in rows.items()} == {"up": "growing", "flat": "stable", "down": "shrinking"}
    assert rows["up"]["slopePerYear"] == pytest.approx(120.0) and rows["up"]["errorPerYear"] == pytest.approx(0.0, abs=1e-9)
