"""Streaming ingest and statistics survive a stop and restart without loss or repeats."""

import os

from pyspark.sql import functions as F

from tagpulse.operators.activity import tag_month_stats
from tagpulse.plans import catalog
from tagpulse.sources import dump
from tagpulse.streaming.ingest import read_ingested_table, read_line_stream, start_dump_ingest
from tagpulse.streaming.stats import current_tag_month_stats, start_tag_month_stats


def _deliver(lines, source, parts, which):
    part = F.pmod(F.xxhash64("value"), F.lit(parts))
    for k in which:
        lines.filter(part == k).coalesce(1).write.mode("append").parquet(source)


def _sorted(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_stream_ingest_and_stats_with_restart(spark, data_root, scratch):
    lines = dump.read_dump_lines(spark, os.path.join(data_root, "odd", "post_xml.parquet"), "parquet")
    source = os.path.join(scratch, "source")
    tables, stats = os.path.join(scratch, "tables"), os.path.join(scratch, "stats")
    ingest_cp, stats_cp = os.path.join(scratch, "cp-ingest"), os.path.join(scratch, "cp-stats")

    def run():
        for q in (start_dump_ingest(read_line_stream(spark, source, "parquet", 1), tables, ingest_cp),
                  start_tag_month_stats(read_line_stream(spark, source, "parquet", 1), stats, stats_cp)):
            q.awaitTermination()

    _deliver(lines, source, 3, [0])
    run()
    run()  # a restart with nothing new changes nothing
    _deliver(lines, source, 3, [1, 2])
    run()

    assert _sorted(read_ingested_table(spark, tables, "questions")) == _sorted(dump.ingest_questions(lines))
    assert _sorted(read_ingested_table(spark, tables, "answers")) == _sorted(dump.ingest_answers(lines))
    assert _sorted(read_ingested_table(spark, tables, "rejects")) == _sorted(dump.rejected_rows(lines))
    assert _sorted(current_tag_month_stats(spark, stats)) == _sorted(tag_month_stats(dump.ingest_questions(lines)))


def test_running_statistics_leave_out_answers_before_the_parse(spark, data_root, scratch, capsys):
    lines = dump.read_dump_lines(spark, os.path.join(data_root, "odd", "post_xml.parquet"), "parquet")
    source, stats = os.path.join(scratch, "source"), os.path.join(scratch, "stats")
    _deliver(lines, source, 1, [0])
    query = start_tag_month_stats(read_line_stream(spark, source, "parquet"), stats, os.path.join(scratch, "cp"))
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    last_filter = plan.rindex(" Filter ")
    assert plan.rindex("from_xml") < last_filter and "PostTypeId" in plan[last_filter:]
    assert _sorted(current_tag_month_stats(spark, stats)) == _sorted(tag_month_stats(dump.ingest_questions(lines)))


def test_tables_read_empty_before_the_first_batch(spark, scratch):
    assert read_ingested_table(spark, os.path.join(scratch, "none"), "questions").count() == 0
    assert read_ingested_table(spark, os.path.join(scratch, "none"), "rejects").columns == ["value", "reason"]
    assert current_tag_month_stats(spark, os.path.join(scratch, "none")).count() == 0


def test_streamed_queries_equal_batch(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert _sorted(catalog.streaming_ingest_dump(spark, folder)) == _sorted(catalog.ingest_questions(spark, folder))
    assert _sorted(catalog.streaming_tag_month_stats(spark, folder)) == _sorted(catalog.dump_tag_month_stats(spark, folder))
