"""Responsiveness: how long questions wait for a first or an accepted answer.

A delay row is (qid, tag, timeMs): the minimum, over the question's rows of
that tag and its matching answers, of answer time minus question time. Negative
delays (answers dated before their question) are kept; see
:func:`tagpulse.operators.quality.answers_before_question` to find them.

Both join sides are reduced to one row per key before the join (earliest
answer time per parent or answer id; latest asked time per question row key),
so a question with many answers, or a row delivered many times, costs one
joined row and never reaches a reducer whole.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse import schema as S
from tagpulse.functions.durations import spell_duration
from tagpulse.operators.order_stats import exact_quantiles


def time_to_first_answer(questions: DataFrame, answers: DataFrame, with_open: bool = False) -> DataFrame:
    """Delay to the earliest answer per (qid, tag), for questions declaring answers.

    A question declaring 0 answers has no row even when answers exist; answers
    whose parent is not loaded drop out. Both sides are reduced before the
    join: answers to their earliest time per question, question rows to the
    latest asked time per (qid, tag), so repeated copies of a row collapse
    map-side. The minimum over all pairs is then earliest answer minus latest
    asked time.

    ``with_open`` keeps every (qid, tag), with a null delay where there is none, and adds
    ``askedMs``, the latest asked time of all its rows.
    """
    first = (answers.groupBy(F.col(S.PARENT_ID).alias(S.QID))
             .agg(F.min(S.A_TIMESTAMP).alias("_first_ms")))
    if with_open:
        asked = questions.groupBy(S.QID, S.TAG).agg(
            F.max(S.Q_TIMESTAMP).alias("askedMs"),
            F.max(F.when(F.col(S.ANSWER_COUNT) > 0, F.col(S.Q_TIMESTAMP))).alias("_asked_ms"))
        return (asked.join(first, S.QID, "left")
                .select(S.QID, S.TAG, (F.col("_first_ms") - F.col("_asked_ms")).alias(S.TIME_MS), "askedMs"))
    asked = (questions.filter(F.col(S.ANSWER_COUNT) > 0)
             .groupBy(S.QID, S.TAG).agg(F.max(S.Q_TIMESTAMP).alias("_asked_ms")))
    return (asked.join(first, S.QID)
            .select(S.QID, S.TAG, (F.col("_first_ms") - F.col("_asked_ms")).alias(S.TIME_MS)))


def time_to_accepted_answer(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Delay to the accepted answer per (qid, tag).

    The answer's parent and the declared answer count are not checked, so an
    accepted answer filed under another question still counts; an accepted id
    matching no answer gives no row. Both sides are reduced per join key first
    (see :func:`time_to_first_answer`).
    """
    accepted = (answers.groupBy(F.col(S.AID).alias(S.ACCEPTED_ANSWER_ID))
                .agg(F.min(S.A_TIMESTAMP).alias("_accepted_ms")))
    asked = (questions.filter(F.col(S.ACCEPTED_ANSWER_ID).isNotNull())
             .groupBy(S.QID, S.TAG, S.ACCEPTED_ANSWER_ID)
             .agg(F.max(S.Q_TIMESTAMP).alias("_asked_ms")))
    return (asked.join(accepted, S.ACCEPTED_ANSWER_ID)
            .groupBy(S.QID, S.TAG)
            .agg(F.min(F.col("_accepted_ms") - F.col("_asked_ms")).alias(S.TIME_MS)))


def delay_text(delays: DataFrame) -> DataFrame:
    """Delay rows with ``timeText``, the delay spelled in words."""
    return delays.select(S.QID, S.TAG, S.TIME_MS, spell_duration(F.col(S.TIME_MS)).alias("timeText"))


def _whole_ms(mean):
    # The mean truncated toward zero to whole milliseconds, for spelling.
    return mean.cast("bigint")


def delay_by_tag(delays: DataFrame) -> DataFrame:
    """Mean and shortest delay per tag, in milliseconds and in words, fastest first."""
    return (delays.groupBy(S.TAG)
            .agg(F.avg(S.TIME_MS).alias(S.AVG_TIME_MS), F.min(S.TIME_MS).alias(S.MIN_TIME_MS))
            .select(S.TAG, S.AVG_TIME_MS, S.MIN_TIME_MS,
                    spell_duration(_whole_ms(F.col(S.AVG_TIME_MS))).alias(S.AVG_TIME_TEXT),
                    spell_duration(F.col(S.MIN_TIME_MS)).alias(S.MIN_TIME_TEXT))
            .orderBy(S.AVG_TIME_MS, S.TAG))


def delay_overall(delays: DataFrame) -> DataFrame:
    """One row: mean delay over all (qid, tag) rows, so multi-tag questions weigh more.

    Empty input gives one row of nulls.
    """
    return (delays.agg(F.avg(S.TIME_MS).alias(S.AVG_TIME_MS))
            .select(S.AVG_TIME_MS, spell_duration(_whole_ms(F.col(S.AVG_TIME_MS))).alias(S.AVG_TIME_TEXT)))


def delay_by_tag_month(delays: DataFrame, questions: DataFrame) -> DataFrame:
    """Mean and shortest delay per tag and month asked; no gap filling.

    A delay row takes the month of its question; a question whose rows carry
    several months counts in each of them.
    """
    months = questions.select(S.QID, S.MONTH).distinct()
    return (delays.join(months, S.QID)
            .groupBy(S.TAG, S.MONTH)
            .agg(F.count(F.lit(1)).alias(S.QUESTION_COUNT),
                 F.avg(S.TIME_MS).alias(S.AVG_TIME_MS),
                 F.min(S.TIME_MS).alias(S.MIN_TIME_MS)))


def delay_percentiles(delays: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of the delay per tag (values that occur)."""
    return exact_quantiles(delays, S.TAG, S.TIME_MS, [S.QID],
                           {"medianMs": 0.5, "p90Ms": 0.9}, count_col="n")


def approx_delay_quantiles(delays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per tag from a mergeable sketch.

    Rank error is at most about n / ``accuracy``; memory per group is bounded,
    so it is cheap enough for every refresh.
    """
    q = F.percentile_approx(S.TIME_MS, [0.5, 0.9], accuracy)
    return (delays.groupBy(S.TAG)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(S.TAG, "n", F.col("_q")[0].alias("medianMs"), F.col("_q")[1].alias("p90Ms")))


DAY_MS = 86_400_000


def unanswered_wait_by_tag(questions: DataFrame, answers: DataFrame, until: Column) -> DataFrame:
    """How long askers wait per tag, with questions that still wait counted as "longer than so far".

    A wait ends with the first answer (see :func:`time_to_first_answer`); open ones have
    lasted until ``until`` (epoch ms). The share still waiting after a time t is the product,
    over all lengths up to t, of the share of those waiting so long that wait on (the
    Kaplan-Meier estimate). ``medianWaitMs`` is where it falls to a half, null if it never
    does; ``openAfterDay`` is the share after one day.

    The lengths of a tag fall into at most some thousand classes, each about one percent
    wide, so no task sorts all waits of a common tag. Sums over whole classes tell in which
    one the share falls to a half; only that one is looked through for the median.
    """
    waits = time_to_first_answer(questions, answers, with_open=True)
    lasted = waits.select(S.TAG, F.coalesce(S.TIME_MS, until - F.col("askedMs")).alias("ms"), F.col(S.TIME_MS).isNotNull().alias("over"))
    width = F.floor(F.log2(F.abs("ms") + F.lit(1)) * 64)
    # Waits of unknown length are left out here, so that all uses of the lengths share one shuffle.
    lengths = (lasted.groupBy(S.TAG, "ms").agg(F.count_if("over").alias("over"), F.count_if(~F.col("over")).alias("open"))
               .withColumn("class", F.when(F.col("ms") < 0, -width).otherwise(width)).filter(F.col("class").isNotNull()))

    n, up_from = F.col("over") + F.col("open"), Window.partitionBy(S.TAG, "class").orderBy("ms")
    waiting = F.col("_longer") + F.sum(n).over(up_from.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # Logarithms turn the product into sums; the share is 0 once nobody waits on.
    stay = F.when(F.col("over") == F.col("_waiting"), F.lit(float("-inf"))).otherwise(F.log(1 - F.col("over") / F.col("_waiting")))

    def lengths_in(classes: DataFrame) -> DataFrame:
        return lengths.join(classes, [S.TAG, "class"]).withColumn("_waiting", waiting).withColumn("_stay", stay)

    in_class = lengths.groupBy(S.TAG, "class").agg(F.sum(n).alias("_in_class"))
    longer = F.sum("_in_class").over(Window.partitionBy(S.TAG).orderBy(F.desc("class"))) - F.col("_in_class")
    classes = lengths_in(in_class.select(S.TAG, "class", longer.alias("_longer"))).groupBy(S.TAG, "class", "_longer").agg(
        F.sum(n).alias("_n"), F.sum("open").alias("_open"), F.sum("_stay").alias("_of_class"),
        F.sum(F.when(F.col("ms") <= DAY_MS, F.col("_stay"))).alias("_of_day"))
    earlier = F.coalesce(F.sum("_of_class").over(Window.partitionBy(S.TAG).orderBy("class").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    half, place = 0.5 + 1e-9, F.struct("class", "_longer", "_earlier")
    tags = classes.withColumn("_earlier", earlier).groupBy(S.TAG).agg(
        F.sum("_n").alias(S.QUESTION_COUNT), F.sum("_open").alias("openCount"),
        F.exp(F.coalesce(F.sum("_of_day"), F.lit(0.0))).alias("openAfterDay"),
        # The last class, where the share stays above a half, if it does so everywhere.
        F.coalesce(F.min(F.when(F.exp(F.col("_earlier") + F.col("_of_class")) <= half, place)), F.max(place)).alias("_half"))

    figures = [S.TAG, S.QUESTION_COUNT, "openCount", "openAfterDay"]
    share = F.exp(F.col("_earlier") + F.sum("_stay").over(up_from.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (lengths_in(tags.select(*figures, "_half.*")).withColumn("_share", share).groupBy(*figures)
            .agg(F.min(F.when((F.col("over") > 0) & (F.col("_share") <= half), F.col("ms"))).alias("medianWaitMs"))
            .select(S.TAG, S.QUESTION_COUNT, "openCount", "medianWaitMs", "openAfterDay"))
