"""The command line, end to end in its own process: text dump -> ingest -> reports."""

import glob
import os
import subprocess
import sys

from tagpulse.plans.reports import REPORT_NAMES

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(os.environ, PYTHONPATH=ROOT)
    done = subprocess.run([sys.executable, "-m", "tagpulse", *args, "--master", "local[2]"],
                          capture_output=True, text=True, env=env, timeout=600, cwd=ROOT)
    assert done.returncode == 0, done.stderr[-2000:]
    return done.stdout


def test_ingest_then_report(spark, data_root, scratch):
    lines = [r.value for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "post_xml.parquet")).collect()]
    dump_file = os.path.join(scratch, "posts.xml")
    with open(dump_file, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    tables, reports = os.path.join(scratch, "tables"), os.path.join(scratch, "reports")
    out = _run("ingest", "--dump", dump_file, "--out", tables)
    assert "questions" in out and "rejects" in out
    _run("reports", "--ingested", tables, "--out", reports, "--top", "5")
    for name in REPORT_NAMES:
        files = [p for p in glob.glob(os.path.join(reports, name, "*.csv"))]
        assert len(files) == 1, name


def test_stream_once_over_text_arrivals(spark, data_root, scratch):
    lines = [r.value for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "post_xml.parquet")).collect()]
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    half = len(lines) // 2
    for i, part in enumerate((lines[:half], lines[half:])):
        with open(os.path.join(incoming, f"posts-{i}.xml"), "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in part))
    live, cp = os.path.join(scratch, "live"), os.path.join(scratch, "cp")
    _run("stream", "--source", incoming, "--out", live, "--checkpoint", cp, "--once")
    assert "filesAfter" in _run("compact", "--out", live)
    from tagpulse.sources import dump
    from tagpulse.streaming.ingest import read_ingested_table
    frame = spark.createDataFrame([(v,) for v in lines], "value string")
    got = sorted(map(repr, map(tuple, read_ingested_table(spark, os.path.join(live, "tables"), "questions").collect())))
    assert got == sorted(map(repr, map(tuple, dump.ingest_questions(frame).collect())))
