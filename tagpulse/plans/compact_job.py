"""Upkeep job: compact the tables that streaming ingest keeps, and report their files."""

from pyspark.sql import DataFrame, SparkSession

from tagpulse.streaming.compaction import count_files
from tagpulse.streaming.ingest import TABLE_SCHEMAS, compact_ingested_tables, read_ingested_table
from tagpulse.streaming.stats import compact_tag_month_stats, current_tag_month_stats


def compact_streamed_tables(spark: SparkSession, tables_dir: str, stats_dir: str) -> DataFrame:
    """Compact all four streamed tables: rows of each, and the files its readers open before and after."""
    paths = {name: f"{tables_dir.rstrip('/')}/{name}" for name in TABLE_SCHEMAS} | {"tag_month_stats": stats_dir}
    before = {name: count_files(spark, path) for name, path in paths.items()}
    compact_ingested_tables(spark, tables_dir)
    compact_tag_month_stats(spark, stats_dir)
    rows = {name: read_ingested_table(spark, tables_dir, name).count() for name in TABLE_SCHEMAS}
    rows["tag_month_stats"] = current_tag_month_stats(spark, stats_dir).count()
    report = [(name, rows[name], before[name], count_files(spark, path)) for name, path in paths.items()]
    return spark.createDataFrame(report, "name string, rows bigint, filesBefore bigint, filesAfter bigint")
