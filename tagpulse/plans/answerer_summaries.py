"""Distinct answerers per tag for any period, from stored monthly summaries.

Distinct users can't be added up over months: who answers in two months counts once. So
each tag and month keeps a sketch of its answerers, of 16 KB at most, and sketches of any
months merge into that of the whole period. New answers are merged into the stored sketches
without reading any earlier answer, and taking answers in twice changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse import schema as S
from tagpulse.plans.ingest_job import new_load, newest_table

#: Logarithm of a sketch's registers; estimates are off by 0.8 % on average.
SKETCH_BITS = 14
SUMMARIES = "answerers"


def monthly_answerers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """(tag, month, answerers): a sketch of the known users who answered in each tag and month."""
    asked = questions.filter(F.col(S.ANSWER_COUNT) > 0).select(S.QID, S.TAG).distinct()
    given = (answers.filter(F.col(S.A_OWNER).isNotNull() & F.col(S.MONTH).isNotNull())
             .select(F.col(S.PARENT_ID).alias(S.QID), S.MONTH, S.A_OWNER).distinct())
    return asked.join(given, S.QID).groupBy(S.TAG, S.MONTH).agg(F.hll_sketch_agg(S.A_OWNER, F.lit(SKETCH_BITS)).alias(SUMMARIES))


def take_answers(spark: SparkSession, questions: DataFrame, answers: DataFrame, folder: str) -> DataFrame:
    """Merge the answers' sketches into those stored under ``folder``; all summaries are returned.

    ``questions`` has at least the questions of these answers.
    """
    summaries, stored = monthly_answerers(questions, answers), newest_table(spark, folder, SUMMARIES)
    if stored is not None:
        summaries = summaries.unionByName(stored).groupBy(S.TAG, S.MONTH).agg(F.hll_union_agg(SUMMARIES).alias(SUMMARIES))
    path = f"{new_load(folder)}/{SUMMARIES}"
    summaries.write.parquet(path)
    return spark.read.parquet(path)


def answerers_in_periods(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Estimated answerers per tag in every span of ``months`` months: tag, fromMonth, toMonth, answererCount.

    Spans end in each month up to the last one with answers in any tag; a tag has those
    in which somebody answered.
    """
    month = F.to_date(S.MONTH)
    last = summaries.agg(F.max(F.to_date(S.MONTH))).scalar()
    ends = F.sequence(month, F.least(F.add_months(month, months - 1), last), F.expr("interval 1 month"))
    spans = summaries.select(S.TAG, SUMMARIES, F.explode(ends).alias("end")).groupBy(S.TAG, "end").agg(F.hll_union_agg(SUMMARIES).alias(SUMMARIES))
    return spans.select(S.TAG, F.add_months("end", 1 - months).cast("string").alias("fromMonth"), F.col("end").cast("string").alias("toMonth"),
                        F.hll_sketch_estimate(SUMMARIES).cast("double").alias("answererCount"))
