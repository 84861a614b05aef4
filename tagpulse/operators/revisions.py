"""Which published monthly figures each delivery of questions changes.

Only questions whose state a delivery changes matter: their old state leaves the figures and
their new one enters. Summed per delivery, tag and month these differences are small; running
sums over the deliveries give the figures before and after each, so no delivery's figures
are ever computed from all questions again.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse import schema as S
from tagpulse.functions.tags import tag_array
from tagpulse.functions.time import month_bucket
from tagpulse.operators.activity import measure_aggregates

_KEYS = ("qid", "delivery", "arrival")
#: What the figures depend on.
_COUNTED = ["tags", "creation_date", "answer_count", "accepted_answer_id", "view_count"]


def delivered_states(deliveries: DataFrame) -> DataFrame:
    """One row per question and delivery that has it: the row that arrived last in it."""
    state = [c for c in deliveries.columns if c not in _KEYS]
    return (deliveries.groupBy("qid", "delivery").agg(F.max(F.struct("arrival", *state)).alias("row"))
            .select("qid", "delivery", "row.*"))


def published_figure_revisions(deliveries: DataFrame) -> DataFrame:
    """Changed figures: delivery, tag, month, measure, valueBefore, valueAfter.

    A figure counts as published once an earlier delivery gave its tag and month a question;
    a tag and month that a delivery leaves without questions goes to 0.
    """
    created = deliveries.schema["creation_date"].dataType
    by_delivery = Window.partitionBy("qid").orderBy("delivery")
    states = delivered_states(deliveries).select("qid", "delivery", F.struct(*_COUNTED).alias("new"))
    changed = states.withColumn("old", F.lag("new").over(by_delivery)).filter(~F.col("new").eqNullSafe(F.col("old")))
    entries = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))
    signed = changed.select("delivery", F.inline(entries)).filter(F.col("row").isNotNull()).select("delivery", "sign", "row.*")
    tagged = signed.select(
        "delivery", "sign", F.explode(tag_array(F.col("tags"))).alias(S.TAG), month_bucket(F.col("creation_date"), created).alias(S.MONTH),
        F.col("answer_count").alias(S.ANSWER_COUNT), F.col("accepted_answer_id").alias(S.ACCEPTED_ANSWER_ID), F.col("view_count").alias(S.VIEW_COUNT))
    parts = tagged.groupBy("delivery", "sign", S.TAG, S.MONTH).agg(*measure_aggregates())
    steps = parts.groupBy("delivery", S.TAG, S.MONTH).agg(*[F.coalesce(F.sum(F.col("sign") * F.col(m)), F.lit(0)).alias(m) for m in S.MEASURES])

    so_far = Window.partitionBy(S.TAG, S.MONTH).orderBy("delivery")
    figures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("step"), F.col(f"{m}_after").alias("valueAfter")) for m in S.MEASURES])
    return (steps.withColumns({f"{m}_after": F.sum(m).over(so_far) for m in S.MEASURES})
            .filter(F.col(f"{S.QUESTION_COUNT}_after") > F.col(S.QUESTION_COUNT))
            .select("delivery", S.TAG, S.MONTH, F.inline(figures)).filter("step != 0")
            .select("delivery", S.TAG, S.MONTH, "measure", (F.col("valueAfter") - F.col("step")).alias("valueBefore"), "valueAfter"))
