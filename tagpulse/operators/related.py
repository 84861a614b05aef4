"""Which tags are used together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse import schema as S


def related_tags(questions: DataFrame) -> DataFrame:
    """Pairs of tags on the same questions: tagA, tagB, questionCount and overlap.

    ``overlap`` is the share of the questions with either tag that have both. A question
    delivered in several rows has the tags of all of them, each once. Pairs are made
    inside a question's own sorted tag list, so no join produces them.
    """
    tagged = questions.groupBy(S.QID).agg(F.array_sort(F.collect_set(S.TAG)).alias("tags"))
    sizes = tagged.select(F.explode("tags").alias(S.TAG)).groupBy(S.TAG).agg(F.count(F.lit(1)).alias("n"))
    first = tagged.select("tags", F.posexplode("tags").alias("at", "tagA"))
    pairs = (first.select("tagA", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tagB"))
             .groupBy("tagA", "tagB").agg(F.count(F.lit(1)).alias("questionCount")))
    with_sizes = (pairs.join(sizes.select(F.col(S.TAG).alias("tagA"), F.col("n").alias("of_a")), "tagA")
                  .join(sizes.select(F.col(S.TAG).alias("tagB"), F.col("n").alias("of_b")), "tagB"))
    either = F.col("of_a") + F.col("of_b") - F.col("questionCount")
    return with_sizes.select("tagA", "tagB", "questionCount", (F.col("questionCount") / either).alias("overlap"))
