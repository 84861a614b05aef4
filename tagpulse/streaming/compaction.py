"""Compaction of streamed tables, which otherwise gain small files with every batch.

A streamed table holds a partition ``batch_id=<n>`` for each batch. Compaction writes
the rows of several batches into a segment: a folder of few, large files that is named
for its first and last batch. A table consists of its complete segments and the batches
after them; a segment inside a wider one counts no more. So readers see every batch
exactly once at any moment. A compaction that stopped part way leaves a segment that is
never complete, and a batch that the stream repeats after a stop is not counted again.

A segment absorbs those before it that are no larger than itself. This keeps their number
small, and each row is rewritten only a few times, however long the stream runs.

Replaced files stay where they are, so that reads already under way end well.
"""

import math
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tagpulse.plans.export import path_exists

SEGMENTS = "_segments"
FILE_BYTES = 128 << 20


class Part(NamedTuple):
    """A segment, or a batch that no segment holds yet."""

    first: int
    last: int
    path: str


def _list_folder(spark: SparkSession, path: str) -> list[str]:
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(folder)]


def _size(spark: SparkSession, path: str) -> int:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()


def current_parts(spark: SparkSession, path: str) -> tuple[list[Part], list[Part]]:
    """The segments that count, and the batches after them, each in the order of batches."""
    # Batches first: those that a new segment takes in meanwhile are then left out below.
    batches = sorted(int(name.partition("=")[2]) for name in _list_folder(spark, path) if name.startswith("batch_id="))
    found = []
    for name in _list_folder(spark, f"{path}/{SEGMENTS}"):
        first, last, _ = name.split("-")
        found.append(Part(int(first), int(last), f"{path}/{SEGMENTS}/{name}"))
    segments, begin = [], math.inf
    for part in sorted(found, key=lambda part: (-part.last, part.first, part.path)):
        if part.last < begin and path_exists(spark, f"{part.path}/_SUCCESS"):
            segments.insert(0, part)
            begin = part.first
    covered = segments[-1].last if segments else -1
    return segments, [Part(n, n, f"{path}/batch_id={n}") for n in batches if n > covered]


def _read(spark: SparkSession, path: str, schema: T.StructType, segments: list[Part], batches: list[Part]) -> DataFrame:
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    rows = spark.createDataFrame([], schema)
    if segments:
        rows = spark.read.schema(schema).parquet(*[part.path for part in segments])
    if batches:
        streamed = spark.read.schema(schema).option("basePath", path).parquet(*[part.path for part in batches])
        rows = rows.unionByName(streamed) if segments else streamed
    return rows


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a streamed table with their ``batch_id``; none before its first batch."""
    path = path.rstrip("/")
    return _read(spark, path, schema, *current_parts(spark, path))


def compact_batches(spark: SparkSession, path: str, schema: T.StructType, file_bytes: int = FILE_BYTES,
                    reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Bring the batches after the last segment into a new one, in files of about ``file_bytes``.

    ``reduce`` may drop rows that later ones replace. Streaming may go on meanwhile, but
    only one compaction of a table should run at a time. Without new batches nothing happens.
    """
    path = path.rstrip("/")
    segments, batches = current_parts(spark, path)
    if not batches:
        return
    absorbed, size = [], sum(_size(spark, part.path) for part in batches)
    while segments and (before := _size(spark, segments[-1].path)) <= size:
        absorbed.insert(0, segments.pop())
        size += before
    first, last = (absorbed or batches)[0].first, batches[-1].last
    rows = reduce(_read(spark, path, schema, absorbed, batches))
    rows.coalesce(max(1, math.ceil(size / file_bytes))).write.parquet(f"{path}/{SEGMENTS}/{first}-{last}-{uuid.uuid4().hex}")


def count_files(spark: SparkSession, path: str) -> int:
    """Number of data files that a reader of the table opens."""
    path = path.rstrip("/")
    return sum(name.endswith(".parquet") for parts in current_parts(spark, path) for part in parts for name in _list_folder(spark, part.path))
