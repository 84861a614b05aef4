"""Running per-tag monthly statistics over a stream of dump lines.

The six measures are a streaming aggregation keyed by (tag, month) with no
watermark: a question dated in an old month updates that month's row whenever
it arrives, so no row is ever closed and state holds one entry per key.
Each trigger's updated rows are stored as partition ``batch_id=<n>`` of a
changelog table; the current table is each key's row from its latest batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagpulse import schema as S
from tagpulse.operators.activity import tag_month_stats
from tagpulse.sources import dump
from tagpulse.streaming.compaction import compact_batches, read_batches
from tagpulse.streaming.ingest import write_batch_partition

CHANGELOG_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in (S.TAG, S.MONTH)]
                                + [T.StructField(name, T.LongType()) for name in S.MEASURES])


def start_tag_month_stats(lines: DataFrame, table_dir: str, checkpoint_dir: str,
                          available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Start maintaining the statistics of the line stream in ``table_dir``."""
    stats = tag_month_stats(dump.questions_of(dump.classify_lines(dump.question_candidates(lines))))

    def store(updated: DataFrame, batch_id: int) -> None:
        write_batch_partition(updated, table_dir, batch_id)

    writer = (stats.writeStream.outputMode("update")
              .foreachBatch(store)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _latest(changes: DataFrame) -> DataFrame:
    """For each (tag, month), its row from the latest batch."""
    latest = changes.groupBy(S.TAG, S.MONTH).agg(F.max(F.struct("batch_id", *S.MEASURES)).alias("_row"))
    return latest.select(S.TAG, S.MONTH, *[F.col(f"_row.{m}").alias(m) for m in [*S.MEASURES, "batch_id"]])


def current_tag_month_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current statistics: for each (tag, month), its row from the latest batch."""
    return _latest(read_batches(spark, table_dir, CHANGELOG_SCHEMA)).drop("batch_id")


def compact_tag_month_stats(spark: SparkSession, table_dir: str) -> None:
    """Bring the changelog into few large files, without the rows that later ones replace."""
    compact_batches(spark, table_dir, CHANGELOG_SCHEMA, reduce=_latest)
