"""Keep every version a question ever had, so that reports can be restated as of any delivery.

Stored are each question's state in every delivery that has it, and the history that follows
from them: one row per state, with the deliveries between which it held. Since the states of
all deliveries are kept, a delivery that comes late finds its place between others; one that
comes again changes nothing. Each run writes a load of its own, the history last, and readers
take the newest complete load, so a run that stopped part way is as if it had not been.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.operators.revisions import delivered_states
from tagpulse.plans.ingest_job import new_load, newest_table

STATES, HISTORY = "states", "history"
STATE_COLUMNS = ["title", "tags", "creation_date", "view_count", "answer_count", "accepted_answer_id", "owner_user_id", "score"]


def question_history(states: DataFrame) -> DataFrame:
    """(qid, validFrom, validTo, the state's columns) from one state per question and delivery.

    ``validTo`` is the delivery that replaced the state, null while it is current.
    """
    by_delivery = Window.partitionBy("qid").orderBy("delivery")
    state = F.struct(*STATE_COLUMNS)
    new = states.withColumn("before", F.lag(state).over(by_delivery)).filter(~state.eqNullSafe(F.col("before")))
    return new.select("qid", F.col("delivery").alias("validFrom"), F.lead("delivery").over(by_delivery).alias("validTo"), *STATE_COLUMNS)


def take_into_history(spark: SparkSession, deliveries: DataFrame, folder: str) -> DataFrame:
    """Take delivered question rows into the history under ``folder``; the new history is returned."""
    stored, load = newest_table(spark, folder, STATES, last=HISTORY), new_load(folder)
    rows = deliveries.select("qid", "delivery", "arrival", *STATE_COLUMNS)
    delivered_states(rows if stored is None else rows.unionByName(stored)).write.parquet(f"{load}/{STATES}")
    question_history(spark.read.parquet(f"{load}/{STATES}")).write.parquet(f"{load}/{HISTORY}")
    return spark.read.parquet(f"{load}/{HISTORY}")


def questions_as_of(history: DataFrame, delivery: int) -> DataFrame:
    """The question table as it was after a delivery, one row per question."""
    held = (F.col("validFrom") <= delivery) & (F.col("validTo").isNull() | (F.col("validTo") > delivery))
    return history.filter(held).select("qid", *STATE_COLUMNS)
