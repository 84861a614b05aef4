"""From which technology to which the site's helpers move over the years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse import schema as S


def answerer_moves(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Moves between the tags that users answer most in: fromTag, toTag, moveCount, share.

    A user's home in a year is the tag with most of their answers, of equal ones the first
    by name. Each two successive homes make a move, also where the tag stays the same;
    years without answers are skipped. ``share`` is the part of all moves from ``fromTag``.
    Anonymous answers and those to questions that declare none are left out, and repeated
    rows count once.

    Both sides lose their repeats before the join, and everything after it is counted per
    user, year and tag, so an account with a large part of all answers stays small.
    """
    asked = questions.filter(F.col(S.ANSWER_COUNT) > 0).select(S.QID, S.TAG).distinct()
    given = (answers.filter(F.col(S.A_OWNER).isNotNull() & F.col(S.MONTH).isNotNull())
             .select(F.col(S.PARENT_ID).alias(S.QID), S.A_OWNER, S.AID, F.substring(S.MONTH, 1, 4).alias("year")).distinct())
    helped = (asked.join(given, S.QID).select(S.A_OWNER, S.AID, S.TAG, "year").distinct()
              .groupBy(S.A_OWNER, "year", S.TAG).agg(F.count(F.lit(1)).alias("n")))
    most = F.min(F.struct((-F.col("n")).alias("order"), S.TAG))[S.TAG]
    homes = helped.groupBy(S.A_OWNER, "year").agg(most.alias("toTag"))
    by_year = Window.partitionBy(S.A_OWNER).orderBy("year")
    moves = (homes.withColumn("fromTag", F.lag("toTag").over(by_year)).filter(F.col("fromTag").isNotNull())
             .groupBy("fromTag", "toTag").agg(F.count(F.lit(1)).alias("moveCount")))
    leaving = F.sum("moveCount").over(Window.partitionBy("fromTag"))
    return moves.select("fromTag", "toTag", "moveCount", (F.col("moveCount") / leaving).alias("share"))
