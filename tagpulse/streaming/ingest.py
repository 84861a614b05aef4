"""Continuous dump ingest: keep question, answer and reject tables current.

Each micro-batch of new dump lines is classified once (see
:func:`tagpulse.sources.dump.classify_lines`) and appended to the three tables
under ``tables_dir`` as partition ``batch_id=<n>``. Reading a table drops the
partition column, giving exactly the rows a batch ingest of all lines so far
would give.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagpulse import schema as S
from tagpulse.sources import dump
from tagpulse.streaming.compaction import compact_batches, read_batches

TABLE_SCHEMAS = {
    "questions": S.QUESTION_SCHEMA,
    "answers": S.ANSWER_SCHEMA,
    "rejects": T.StructType().add("value", "string").add("reason", "string"),
}


def read_line_stream(spark: SparkSession, source_dir: str, fmt: str = "text",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of dump lines (``value``) from files arriving in ``source_dir``."""
    reader = spark.readStream.schema("value string").format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir).select(S.LINE)


def write_batch_partition(frame: DataFrame, path: str, batch_id: int) -> None:
    """Write ``frame`` as partition ``batch_id`` of ``path``, replacing any earlier attempt."""
    (frame.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id")
     .parquet(path))


def start_dump_ingest(lines: DataFrame, tables_dir: str, checkpoint_dir: str,
                      available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start ingesting the line stream into ``tables_dir/{questions,answers,rejects}``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it runs on ``processing_time`` triggers until stopped.
    """
    tables_dir = tables_dir.rstrip("/")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        classified = dump.classify_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch_partition(dump.questions_of(classified), f"{tables_dir}/questions", batch_id)
            write_batch_partition(dump.answers_of(classified), f"{tables_dir}/answers", batch_id)
            write_batch_partition(dump.rejects_of(classified), f"{tables_dir}/rejects", batch_id)
        finally:
            classified.unpersist()

    writer = (lines.writeStream.foreachBatch(ingest_batch)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Current rows of the streamed table ``name`` (questions, answers or rejects)."""
    return read_batches(spark, f"{tables_dir.rstrip('/')}/{name}", TABLE_SCHEMAS[name]).drop("batch_id")


def compact_ingested_tables(spark: SparkSession, tables_dir: str) -> None:
    """Bring the small files of the three streamed tables into few large ones."""
    for name, schema in TABLE_SCHEMAS.items():
        compact_batches(spark, f"{tables_dir.rstrip('/')}/{name}", schema)
