"""Ingest job: parse a posts dump once into question, answer and reject tables.

Later report runs read the parquet tables instead of re-parsing XML. The dump
is classified in one pass and that classification (without post bodies) is
persisted, so the three writes share one parse. Every run writes a load of its
own under the output folder, and readers take the newest load that is complete.
A run that stopped part way is thus never seen, and a rerun over the same input
replaces what readers get, whole, without touching any older file.
"""

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tagpulse.plans.export import path_exists
from tagpulse.sources import dump

TABLES = ["questions", "answers", "rejects"]
#: Written last; a load that has it is complete.
COUNTS = "counts"


def new_load(out_dir: str) -> str:
    """A new folder under ``out_dir`` that sorts after all earlier loads."""
    return f"{out_dir.rstrip('/')}/load-{time.time_ns():020d}-{uuid.uuid4().hex}"


def ingest_dump(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write a load of ``questions``, ``answers`` and ``rejects`` tables under ``out_dir``.

    Returns ``name, rows`` of the tables written.
    """
    load = new_load(out_dir)
    classified = dump.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, rows in zip(TABLES, (dump.questions_of, dump.answers_of, dump.rejects_of)):
            rows(classified).write.parquet(f"{load}/{name}")
    finally:
        classified.unpersist()
    counts = [(name, spark.read.parquet(f"{load}/{name}").count()) for name in TABLES]
    spark.createDataFrame(counts, "name string, rows bigint").write.parquet(f"{load}/{COUNTS}")
    return spark.read.parquet(f"{load}/{COUNTS}")


def newest_load(spark: SparkSession, out_dir: str, last: str = COUNTS) -> str:
    """The folder of the newest complete load under ``out_dir``: one with its ``last`` table."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_dir)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    loads = sorted(str(f.getPath()) for f in files.listStatus(root) if f.getPath().getName().startswith("load-"))
    complete = next((path for path in reversed(loads) if path_exists(spark, f"{path}/{last}/_SUCCESS")), None)
    if complete is None:
        raise FileNotFoundError(f"no complete load under {out_dir}")
    return complete


def newest_table(spark: SparkSession, out_dir: str, name: str, last: str | None = None) -> DataFrame | None:
    """The table ``name`` of the newest complete load under ``out_dir``; None before the first."""
    if not path_exists(spark, out_dir):
        return None
    try:
        return spark.read.parquet(f"{newest_load(spark, out_dir, last or name)}/{name}")
    except FileNotFoundError:
        return None


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The newest (questions, answers, rejects) tables written by :func:`ingest_dump`."""
    load = newest_load(spark, out_dir)
    return tuple(spark.read.parquet(f"{load}/{name}") for name in TABLES)
