"""Compacted streams keep every row once, whatever stops, repeats or arrives later."""

import os

from pyspark.sql import functions as F

from tagpulse.operators.activity import tag_month_stats
from tagpulse.plans.compact_job import compact_streamed_tables
from tagpulse.sources import dump
from tagpulse.streaming.compaction import SEGMENTS, compact_batches, count_files, current_parts, read_batches
from tagpulse.streaming.ingest import TABLE_SCHEMAS, read_ingested_table, read_line_stream, start_dump_ingest, write_batch_partition
from tagpulse.streaming.stats import current_tag_month_stats, start_tag_month_stats

REJECTS = TABLE_SCHEMAS["rejects"]


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_streams_go_on_after_compaction(spark, data_root, scratch):
    lines = dump.read_dump_lines(spark, os.path.join(data_root, "odd", "post_xml.parquet"), "parquet")
    source, tables, stats = (os.path.join(scratch, name) for name in ("source", "tables", "stats"))
    for some in (range(3), range(3, 5)):
        for k in some:
            lines.filter(F.pmod(F.xxhash64("value"), F.lit(5)) == k).coalesce(1).write.mode("append").parquet(source)
        start_dump_ingest(read_line_stream(spark, source, "parquet", 1), tables, f"{scratch}/cp-ingest").awaitTermination()
        start_tag_month_stats(read_line_stream(spark, source, "parquet", 1), stats, f"{scratch}/cp-stats").awaitTermination()
        report = {r["name"]: r for r in compact_streamed_tables(spark, tables, stats).collect()}
        assert all(r["filesAfter"] <= min(2, r["filesBefore"]) for r in report.values())
    want = {"questions": dump.ingest_questions(lines), "answers": dump.ingest_answers(lines), "rejects": dump.rejected_rows(lines)}
    for name, frame in want.items():
        assert rows(read_ingested_table(spark, tables, name)) == rows(frame)
        assert report[name]["rows"] == frame.count()
    assert rows(current_tag_month_stats(spark, stats)) == rows(tag_month_stats(want["questions"]))


def test_stopped_compaction_and_repeated_batch(spark, scratch):
    table, made = os.path.join(scratch, "table"), []

    def add(batch):
        frame = spark.createDataFrame([(f"line {batch}", "made up"), (f"line {batch}", None)], REJECTS)
        write_batch_partition(frame, table, batch)
        made.extend(rows(frame.withColumn("batch_id", F.lit(batch))))

    compact_batches(spark, table, REJECTS)
    assert count_files(spark, table) == 0
    for batch in range(4):
        add(batch)
    # A compaction that stopped: part of its rows, and no sign of completion.
    stopped = f"{table}/{SEGMENTS}/0-3-stopped"
    spark.createDataFrame(made[:3], read_batches(spark, table, REJECTS).schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stopped)
    assert rows(read_batches(spark, table, REJECTS)) == sorted(made, key=repr)
    for _ in range(2):
        compact_batches(spark, table, REJECTS)
        assert rows(read_batches(spark, table, REJECTS)) == sorted(made, key=repr) and count_files(spark, table) == 1
    # The stream repeats its last batch after a stop.
    write_batch_partition(spark.createDataFrame([("line 3", "made up"), ("line 3", None)], REJECTS), table, 3)
    for batch in range(4, 20):
        add(batch)
        compact_batches(spark, table, REJECTS)
        assert rows(read_batches(spark, table, REJECTS)) == sorted(made, key=repr)
    segments, waiting = current_parts(spark, table)
    assert len(segments) <= 5 and not waiting and segments[0].first == 0 and segments[-1].last == 19


def test_file_size_bounds_the_files(spark, scratch):
    table = os.path.join(scratch, "table")
    for batch in range(6):
        write_batch_partition(spark.range(2000).select(F.sha2(F.col("id").cast("string"), 256).alias("value"), F.lit("made up").alias("reason")), table, batch)
    compact_batches(spark, table, REJECTS, file_bytes=300_000)
    assert 2 <= count_files(spark, table) <= 6 and read_batches(spark, table, REJECTS).count() == 12_000
