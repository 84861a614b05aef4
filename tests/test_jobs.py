"""Report job, ingest job and CSV export, end to end on small inputs."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tagpulse.plans import catalog
from tagpulse.plans.export import read_csv, write_single_csv
from tagpulse.plans.ingest_job import ingest_dump, read_ingested
from tagpulse.plans.reports import REPORT_NAMES, run_trend_reports
from tagpulse.sources import dump
from tagpulse.sources.tables import answers_from_posts, questions_from_posts, read_table


def _data_files(folder):
    return [p for p in glob.glob(os.path.join(folder, "*")) if not os.path.basename(p).startswith(("_", "."))]


def test_csv_round_trip_of_awkward_tags(spark, scratch):
    # Made-up tags with the characters that break naive CSV files.
    tags = ["plain", "a,b", 'say "hi"', " leading", "trailing ", "two\nlines", "ünïcödé", "", None]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(tags)], "tag string, n bigint")
    path = os.path.join(scratch, "out")
    write_single_csv(df, path, ["n"])
    assert len(_data_files(path)) == 1
    with open(_data_files(path)[0], encoding="utf-8") as fh:
        assert fh.readline() == "tag,n\n"
    assert [tuple(r) for r in read_csv(spark, path, df.schema).collect()] == [(t, i) for i, t in enumerate(tags)]
    with pytest.raises(Exception):
        write_single_csv(df, path, ["n"])
    write_single_csv(df.filter("n < 2"), path, ["n"], overwrite=True)
    assert read_csv(spark, path, df.schema).count() == 2


def test_report_job_from_tables(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    questions = questions_from_posts(read_table(spark, folder, "question_posts"))
    answers = answers_from_posts(read_table(spark, folder, "answer_posts"))
    out = os.path.join(scratch, "reports")
    counts = {r.report: r.rows for r in run_trend_reports(spark, questions, answers, out, top_n=5).collect()}
    assert list(counts) == REPORT_NAMES
    for name in REPORT_NAMES:
        assert len(_data_files(os.path.join(out, name))) == 1
    assert counts["allStatsByTag"] == catalog.tag_stats(spark, folder).count()
    assert counts["allStatsByTagFromTop"] == 5
    assert counts["timeToFirstAnswerAverage"] == 1
    # The leaderboard file is in leaderboard order.
    board = read_csv(spark, os.path.join(out, "allStatsByTag"), catalog.tag_stats(spark, folder).schema)
    assert [tuple(r) for r in board.collect()] == [tuple(r) for r in catalog.tag_stats(spark, folder).collect()]
    with pytest.raises(FileExistsError):
        run_trend_reports(spark, questions, answers, out, top_n=5)
    again = {r.report: r.rows for r in
             run_trend_reports(spark, questions, answers, out, top_n=5, overwrite=True).collect()}
    assert again == counts


def test_report_job_from_dump_matches_tables_it_ingests(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    lines = dump.read_dump_lines(spark, os.path.join(folder, "post_xml.parquet"), "parquet")
    counts = {r.name: r.rows for r in ingest_dump(spark, lines, os.path.join(scratch, "tables")).collect()}
    questions, answers, rejects = read_ingested(spark, os.path.join(scratch, "tables"))
    assert counts == {"questions": questions.count(), "answers": answers.count(), "rejects": rejects.count()}
    assert sorted(map(tuple, questions.collect())) == sorted(map(tuple, dump.ingest_questions(lines).collect()))
    # A load that stopped part way is never read, and a rerun leaves one copy of every row.
    stopped = os.path.join(scratch, "tables", "load-99999999999999999999-stopped")
    questions.limit(3).write.parquet(os.path.join(stopped, "questions"))
    assert read_ingested(spark, os.path.join(scratch, "tables"))[0].count() == counts["questions"]
    again = {r.name: r.rows for r in ingest_dump(spark, lines, os.path.join(scratch, "tables")).collect()}
    assert again == counts
    questions, answers, _ = read_ingested(spark, os.path.join(scratch, "tables"))
    out = os.path.join(scratch, "reports")
    reports = {r.report: r.rows for r in run_trend_reports(spark, questions, answers, out).collect()}
    expected_tags = dump.ingest_questions(lines).select("tag").distinct().count()
    assert reports["allStatsByTag"] == expected_tags


def test_tag_stats_single_csv_reads_back_equal(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = [tuple(r) for r in catalog.tag_stats_single_csv(spark, folder).collect()]
    assert got == [tuple(r) for r in catalog.tag_stats(spark, folder).collect()]


def test_validation_summary_adds_up(spark, data_root):
    folder = os.path.join(data_root, "odd")
    summary = catalog.dump_validation_summary(spark, folder)
    total = summary.agg(F.sum("lines")).first()[0]
    assert total == spark.read.parquet(os.path.join(folder, "post_xml.parquet")).count()
    assert summary.count() == 5


def test_every_report_file_round_trips(spark, data_root, scratch):
    from tagpulse.plans.reports import build_reports
    folder = os.path.join(data_root, "odd")
    questions = questions_from_posts(read_table(spark, folder, "question_posts"))
    answers = answers_from_posts(read_table(spark, folder, "answer_posts"))
    out = os.path.join(scratch, "reports")
    run_trend_reports(spark, questions, answers, out, top_n=20).collect()
    persisted = []
    try:
        for name, (frame, order) in build_reports(questions, answers, 20, persisted).items():
            keep = [c for c in frame.columns if not c.startswith("_")]
            expected = [tuple(r) for r in frame.orderBy(*order).select(*keep).collect()] if order else \
                [tuple(r) for r in frame.select(*keep).collect()]
            schema = frame.select(*keep).schema
            got = [tuple(r) for r in read_csv(spark, os.path.join(out, name), schema).collect()]
            assert got == expected, name
    finally:
        for frame in persisted:
            frame.unpersist()


def test_multi_file_reports_read_back_in_order(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    questions = questions_from_posts(read_table(spark, folder, "question_posts"))
    answers = answers_from_posts(read_table(spark, folder, "answer_posts"))
    out = os.path.join(scratch, "reports")
    # Small reports are merged into one file unless their parts are kept apart.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = {r.report: r.rows for r in
                  run_trend_reports(spark, questions, answers, out, top_n=5, single_file=False).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    board = catalog.tag_stats(spark, folder)
    assert counts["allStatsByTag"] == board.count()
    parts = sorted(glob.glob(os.path.join(out, "allStatsByTag", "part-*.csv")))
    assert len(parts) > 1
    got = [tuple(r) for part in parts for r in read_csv(spark, part, board.schema).collect()]
    assert got == [tuple(r) for r in board.collect()]
