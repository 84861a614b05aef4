"""Each table-based analysis equals its plain-SQL statement run by DuckDB."""

import math
import os

import duckdb
import pytest

from tagpulse.plans import catalog
from tagpulse.plans import duckdb_sql

PAIRS = sorted(
    (name[: -len("_SQL")].lower(), getattr(duckdb_sql, name))
    for name in dir(duckdb_sql)
    if name.endswith("_SQL") and hasattr(catalog, name[: -len("_SQL")].lower()))

ORDERED = {"views_by_tag_month", "answers_by_tag", "accepted_answers_by_tag", "avg_answers_by_tag",
           "tag_stats", "top_tags", "top_tag_stats", "tag_shares", "first_answer_time_by_tag",
           "accepted_answer_time_by_tag", "answers_by_tag_user", "accepted_answers_by_tag_user",
           "answerers_by_tag", "experts_by_tag", "tag_stats_single_csv"}


def _norm(value):
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else round(value, 6)
    return value


def _as_rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ["question_posts", "answer_posts", "question_deliveries", "post_xml"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_every_statement_has_a_query():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_equals_sql(spark, duck, folder, name, sql):
    got = _as_rows(getattr(catalog, name)(spark, folder).collect())
    want = _as_rows(duck.execute(sql).fetchall())
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)
