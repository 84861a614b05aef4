"""Keeping one current row per question."""

import datetime
import os

from tagpulse.operators.quality import upsert_questions
from tagpulse.sources.tables import read_table


def test_upsert_keeps_the_latest_delivery(spark):
    t = datetime.datetime(2020, 1, 1)
    cols = "qid bigint, tags string, creation_date timestamp_ntz, view_count bigint, answer_count bigint"
    first = spark.createDataFrame([(1, "<a>", t, 10, 0), (2, "<b>", t, 5, 1)], cols)
    again = spark.createDataFrame([(1, "<a>", t, 30, 2), (3, None, t, 1, 0), (2, "<b>", t, 5, 1)], cols)
    got = sorted(tuple(r) for r in upsert_questions(first, again).collect())
    assert got == [(1, "<a>", t, 30, 2), (2, "<b>", t, 5, 1), (3, None, t, 1, 0)]
    # Merging the same delivery again changes nothing.
    assert sorted(tuple(r) for r in upsert_questions(upsert_questions(first, again), again).collect()) == got


def test_upsert_takes_an_edit_with_unchanged_counts(spark):
    t = datetime.datetime(2021, 6, 1)
    cols = "qid bigint, tags string, creation_date timestamp_ntz, view_count bigint, answer_count bigint"
    stored = spark.createDataFrame([(1, "<zebra>", t, 10, 2)], cols)
    edited = spark.createDataFrame([(1, "<ant>", t, 10, 2)], cols)
    assert [r.tags for r in upsert_questions(stored, edited).collect()] == ["<ant>"]


def test_upsert_of_loaded_questions_has_one_row_per_qid(spark, data_root):
    posts = read_table(spark, os.path.join(data_root, "odd"), "question_posts")
    merged = upsert_questions(None, posts)
    rows = merged.collect()
    assert len(rows) == posts.select("qid").distinct().count()
    by_qid = {}
    for r in posts.collect():
        best = by_qid.get(r.qid)
        if best is None or (r.view_count, r.answer_count) > (best.view_count, best.answer_count):
            by_qid[r.qid] = r
    for r in rows:
        assert (r.view_count, r.answer_count) == (by_qid[r.qid].view_count, by_qid[r.qid].answer_count)
