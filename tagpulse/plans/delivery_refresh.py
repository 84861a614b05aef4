"""Take question deliveries into a stored question table and its monthly statistics.

A site sends its questions again when they change. Each run merges further deliveries
into the question table, one current row per question, and corrects the statistics by the
difference: questions that changed leave with their old version and enter with the new
one, so unchanged questions are never counted again. The current version of a question is
that of the latest delivery, and of the latest arrival within it, whatever the order in
which deliveries are taken in; taking one in twice changes nothing.

Every run writes both tables as a load of its own, the statistics last, and readers take
the newest complete load. So the two tables always belong together, and a run that
stopped part way is as if it had not been.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse import schema as S
from tagpulse.operators.activity import merge_tag_month_stats, tag_month_stats
from tagpulse.plans.export import path_exists
from tagpulse.plans.ingest_job import new_load, newest_load
from tagpulse.sources.tables import TABLE_SCHEMAS, questions_from_posts

QUESTIONS, STATS = "questions", "tag_month_stats"
_VERSION = ["delivery", "arrival"]


def read_refreshed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The stored (questions, monthly statistics); both empty before the first delivery."""
    if not path_exists(spark, folder):
        questions = spark.createDataFrame([], TABLE_SCHEMAS["question_deliveries"])
        return questions, tag_month_stats(questions_from_posts(questions))
    load = newest_load(spark, folder, last=STATS)
    return spark.read.parquet(f"{load}/{QUESTIONS}"), spark.read.parquet(f"{load}/{STATS}")


def take_deliveries(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Merge delivered question rows into the tables under ``folder``; the new statistics are returned."""
    try:
        questions, stats = read_refreshed(spark, folder)
    except FileNotFoundError:
        # Only stopped runs so far.
        questions, stats = read_refreshed(spark, f"{folder}/none")
    load, columns = new_load(folder), questions.columns
    others = [c for c in columns if c not in ("qid", *_VERSION)]
    latest = rows.groupBy("qid").agg(F.max(F.struct(*_VERSION, *others)).alias("row")).select("qid", "row.*").select(columns)
    stored = questions.select("qid", F.struct(*_VERSION).alias("stored"))
    newer = F.col("stored").isNull() | (F.struct(*_VERSION) > F.col("stored"))
    latest.join(stored, "qid", "left").filter(newer).select(columns).write.parquet(f"{load}/changed")
    changed = spark.read.parquet(f"{load}/changed")
    ids = changed.select("qid")
    questions.join(ids, "qid", "left_anti").select(columns).unionByName(changed).write.parquet(f"{load}/{QUESTIONS}")

    replaced = tag_month_stats(questions_from_posts(questions.join(ids, "qid", "left_semi")))
    minus = replaced.select(S.TAG, S.MONTH, *[(-F.col(m)).alias(m) for m in S.MEASURES])
    merged = merge_tag_month_stats(stats, tag_month_stats(questions_from_posts(changed)), minus)
    merged.filter(F.col(S.QUESTION_COUNT) > 0).write.parquet(f"{load}/{STATS}")
    return spark.read.parquet(f"{load}/{STATS}")
