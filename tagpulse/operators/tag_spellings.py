"""Questions that a technology misses in the reports because tags spell it differently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse import schema as S

# White space of any kind at either end.
_OUTER_SPACE = r"(?U)^\s+|\s+\z"


def clean_tags(tag: Column) -> Column:
    """The distinct clean tags that a tag stands for: its parts between bars, trimmed, in lower case."""
    parts = F.transform(F.split(tag, r"\|"), lambda part: F.lower(F.regexp_replace(part, _OUTER_SPACE, "")))
    return F.array_distinct(F.array_remove(parts, ""))


def tag_spelling_losses(questions: DataFrame) -> DataFrame:
    """Clean tags with questions that only have other spellings of them.

    Returned are cleanTag, exactCount (questions with exactly that tag), allCount (questions
    with any tag that stands for it), missedCount (their difference) and spellings (distinct
    tags that stand for it). Repeated rows change nothing.
    """
    meant = questions.select(S.QID, S.TAG, F.explode(clean_tags(F.col(S.TAG))).alias("cleanTag"))
    exact = F.max(F.col(S.TAG) == F.col("cleanTag"))
    counts = (meant.groupBy("cleanTag", S.QID).agg(exact.alias("exact"))
              .groupBy("cleanTag").agg(F.count_if("exact").alias("exactCount"), F.count(F.lit(1)).alias("allCount")))
    spellings = meant.select("cleanTag", S.TAG).distinct().groupBy("cleanTag").agg(F.count(F.lit(1)).alias("spellings"))
    missed = F.col("allCount") - F.col("exactCount")
    return (counts.filter(missed > 0).join(spellings, "cleanTag")
            .select("cleanTag", "exactCount", "allCount", missed.alias("missedCount"), "spellings"))
