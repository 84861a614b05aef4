"""CSV export: one folder holding exactly one headed, UTF-8 CSV file.

Spreadsheet users and plotting tools want a single file. The rows go to one
writer task (the only way to get one file) and are sorted there, so upstream
aggregation stays fully parallel. Values are quoted RFC 4180 style (quotes
doubled) and leading or trailing spaces are kept, so tags holding commas,
quotes, spaces, line breaks or non-ASCII letters read back unchanged.
"""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _observed(frame: DataFrame) -> tuple[DataFrame, Observation]:
    # Counts rows while the write runs, so no second pass is needed. It must stand above
    # the last shuffle: a sort's sampling pass runs what is below it once more.
    observation = Observation(f"rows-{uuid.uuid4().hex}")
    return frame.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def _rows_written(spark: SparkSession, observation: Observation, path: str) -> int:
    try:
        return int(observation.get["rows"])
    except (Py4JJavaError, KeyError):
        # A plan folded to an empty relation reports no metrics; count the files.
        return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
                .csv(path).count())


def write_single_csv(frame: DataFrame, path: str, order: list[str | Column],
                     overwrite: bool = False) -> int:
    """Write ``frame`` sorted by ``order`` as one headed CSV file in folder ``path``.

    Columns whose names start with ``_`` are sort helpers and are not written.
    An existing folder is refused unless ``overwrite`` is set; with it, the
    folder is replaced whole, so a rerun after a stop leaves no partial output.
    Returns the number of data rows written.
    """
    keep = [c for c in frame.columns if not c.startswith("_")]
    single = frame.repartition(1)
    if order:
        single = single.sortWithinPartitions(*order)
    single, observation = _observed(single)
    (single.select(*keep)
     .write.mode("overwrite" if overwrite else "errorifexists")
     .options(**CSV_OPTIONS)
     .csv(path))
    return _rows_written(frame.sparkSession, observation, path)


def write_ordered_csv(frame: DataFrame, path: str, order: list[str | Column],
                      overwrite: bool = False) -> int:
    """Write ``frame`` as headed CSV part files whose concatenation is in ``order``.

    For reports too large for one writer: a global sort range-partitions the
    rows, each part file is written by its own task, and part names follow the
    ranges. Read the folder with :func:`read_csv` as usual. Returns the number
    of data rows written.
    """
    keep = [c for c in frame.columns if not c.startswith("_")]
    ordered, observation = _observed(frame.orderBy(*order) if order else frame)
    (ordered.select(*keep)
     .write.mode("overwrite" if overwrite else "errorifexists")
     .options(**CSV_OPTIONS)
     .csv(path))
    return _rows_written(frame.sparkSession, observation, path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_single_csv` back with ``schema``."""
    # Null is written as an unquoted empty field and the empty string as "";
    # a null marker that never occurs keeps the two apart when reading.
    return (spark.read.schema(schema)
            .options(**CSV_OPTIONS)
            .option("multiLine", "true")
            .option("nullValue", "\u0000")
            .option("mode", "FAILFAST")
            .csv(path))
