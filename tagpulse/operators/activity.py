"""Question activity per tag and month.

Input is canonical question rows (one per question and tag). Every row counts:
a question counts once per tag, and repeated or re-delivered rows count again.
Views and declared answers belong to the month the question was asked.

All aggregates are plain ``groupBy`` + built-in aggregates, so Spark combines
partial results map-side before the shuffle; a tag holding a large share of all
rows costs one partial row per task, not a hot reducer.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse import schema as S


def views_by_tag(questions: DataFrame) -> DataFrame:
    """Total views per tag (``tag, viewCount``)."""
    return questions.groupBy(S.TAG).agg(F.sum(S.VIEW_COUNT).alias(S.VIEW_COUNT))


def views_by_tag_month(questions: DataFrame) -> DataFrame:
    """Total views per tag and month asked, ordered by tag then month."""
    return (questions.groupBy(S.TAG, S.MONTH)
            .agg(F.sum(S.VIEW_COUNT).alias(S.VIEW_COUNT))
            .orderBy(S.TAG, S.MONTH))


def questions_by_tag(questions: DataFrame) -> DataFrame:
    """Question rows per tag (``tag, countAgg``)."""
    return questions.groupBy(S.TAG).agg(F.count(F.lit(1)).alias(S.COUNT_AGG))


def questions_by_tag_month(questions: DataFrame) -> DataFrame:
    """Question rows per tag and month (``tag, month, countAgg``)."""
    return questions.groupBy(S.TAG, S.MONTH).agg(F.count(F.lit(1)).alias(S.COUNT_AGG))


def tag_uses_by_month(questions: DataFrame) -> DataFrame:
    """Question-tag uses per month: two questions with 3 and 2 tags give 5."""
    return questions.groupBy(S.MONTH).agg(F.count(F.lit(1)).alias(S.COUNT_AGG))


def answers_by_tag(questions: DataFrame) -> DataFrame:
    """Declared answers per tag, most answered first."""
    return (questions.groupBy(S.TAG)
            .agg(F.sum(S.ANSWER_COUNT).alias(S.ANSWER_COUNT))
            .orderBy(F.desc(S.ANSWER_COUNT), S.TAG))


def accepted_answers_by_tag(questions: DataFrame) -> DataFrame:
    """Questions with an accepted answer per tag; tags with none are absent.

    The accepted id is not checked against the answers, so an id pointing at no
    answer still counts.
    """
    return (questions.filter(F.col(S.ACCEPTED_ANSWER_ID).isNotNull())
            .groupBy(S.TAG)
            .agg(F.count(F.lit(1)).alias(S.COUNT_AGG))
            .orderBy(F.desc(S.COUNT_AGG), S.TAG))


def avg_answers_by_tag(questions: DataFrame) -> DataFrame:
    """Mean declared answers per question row of each tag, zeros included."""
    return (questions.groupBy(S.TAG)
            .agg(F.avg(S.ANSWER_COUNT).alias("avgAnswerCount"))
            .orderBy(F.desc("avgAnswerCount"), S.TAG))


def answers_by_tag_month(questions: DataFrame) -> DataFrame:
    """Question rows and declared answers per tag and month."""
    return questions.groupBy(S.TAG, S.MONTH).agg(
        F.count(F.lit(1)).alias(S.QUESTION_COUNT),
        F.sum(S.ANSWER_COUNT).alias(S.ANSWER_COUNT),
    )


def answered_by_tag_month(questions: DataFrame) -> DataFrame:
    """Answered question rows per tag and month; groups with none answered stay at 0."""
    return questions.groupBy(S.TAG, S.MONTH).agg(
        F.count_if(F.col(S.ANSWER_COUNT) > 0).alias(S.QUESTION_WITH_ANSWER_COUNT))


def measure_aggregates():
    """The six question measures as aggregate expressions, in report order."""
    return [
        F.count(F.lit(1)).alias(S.QUESTION_COUNT),
        F.sum(S.ANSWER_COUNT).alias(S.ANSWER_COUNT),
        F.count_if(F.col(S.ANSWER_COUNT) > 0).alias(S.QUESTION_WITH_ANSWER_COUNT),
        F.count_if(F.col(S.ANSWER_COUNT) == 0).alias(S.QUESTION_WITHOUT_ANSWER_COUNT),
        F.count(S.ACCEPTED_ANSWER_ID).alias(S.QUESTION_WITH_ACCEPTED_ANSWER_COUNT),
        F.sum(S.VIEW_COUNT).alias(S.VIEW_COUNT),
    ]


def tag_month_stats(questions: DataFrame) -> DataFrame:
    """The six measures per (tag, month) present, in one aggregation pass.

    A question can be both accepted and unanswered: the declared answer count
    and the accepted id are independent attributes of a post.
    """
    return questions.groupBy(S.TAG, S.MONTH).agg(*measure_aggregates())


def merge_tag_month_stats(*tables: DataFrame) -> DataFrame:
    """Merge partial monthly statistics (e.g. from separate loads) into one table.

    Each measure is summed per (tag, month); a key missing from a table counts
    as zeros. Merging is commutative and associative, an empty table is its
    identity, and merging the statistics of disjoint loads equals
    :func:`tag_month_stats` over their union.
    """
    if not tables:
        raise ValueError("merge_tag_month_stats needs at least one table")
    stacked = reduce(DataFrame.unionByName,
                     [t.select(*S.TAG_MONTH_STATS_COLUMNS) for t in tables])
    return stacked.groupBy(S.TAG, S.MONTH).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in S.MEASURES])


def tag_count(questions: DataFrame) -> DataFrame:
    """Number of distinct tags, compared exactly (one row, ``tagCount``; 0 when empty)."""
    return questions.agg(F.count_distinct(S.TAG).alias("tagCount"))
