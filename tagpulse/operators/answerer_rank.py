"""Rank answerers by whom they help: help for a sought-after answerer counts for more.

Each asker hands their own score on to those who answered them, in proportion to the
answers. A part of every score, and the whole score of those who never asked for help,
goes to all users alike.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse import schema as S
from tagpulse.session import shared_dir

DAMPING = 0.85
#: Rounds that run as one job, and the largest relative change at which the scores are final.
ROUNDS, TOLERANCE = 4, 1e-5


def helps(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """(asker, answerer, n): distinct answers per pair of known, different users.

    ``questions`` has qid, answer_count and owner_user_id, one row per question row.
    """
    asked = questions.filter((F.col("answer_count") > 0) & F.col("owner_user_id").isNotNull()).select(
        F.col("qid").alias("parent_id"), F.col("owner_user_id").alias("asker")).distinct()
    given = answers.filter(F.col("owner_user_id").isNotNull()).select("aid", "parent_id", F.col("owner_user_id").alias("answerer")).distinct()
    return (given.join(asked, "parent_id").filter("asker != answerer").select("aid", "asker", "answerer").distinct()
            .groupBy("asker", "answerer").agg(F.count(F.lit(1)).alias("n")))


def answerer_rank(pairs: DataFrame) -> DataFrame:
    """``userId, answerCount, score`` for everybody in ``pairs`` (see :func:`helps`); scores sum to 1.

    What all users get alike only scales the scores, so each round starts from 1 for
    everybody and adds what askers hand on; the scaling comes last. Scores grow from round
    to round until none changes any more.
    """
    shared_dir(pairs.sparkSession)
    pairs = pairs.checkpoint()
    given = pairs.groupBy("asker").agg(F.sum("n").alias("all"))
    links = pairs.join(given, "asker").select("asker", "answerer", (DAMPING * F.col("n") / F.col("all")).alias("part")).checkpoint()
    users = pairs.select(F.col("answerer").alias("user"), "n").unionByName(pairs.select(F.col("asker").alias("user"), F.lit(0).cast("bigint").alias("n")))
    scores = users.groupBy("user").agg(F.sum("n").alias(S.ANSWER_COUNT), F.lit(1.0).alias("score")).checkpoint()
    everybody = scores.drop("score")
    while True:
        before = scores
        for _ in range(ROUNDS):
            handed = links.join(scores.select(F.col("user").alias("asker"), "score"), "asker").groupBy(F.col("answerer").alias("user")).agg(F.sum(F.col("part") * F.col("score")).alias("handed"))
            scores = everybody.join(handed, "user", "left").select("user", S.ANSWER_COUNT, (1 + F.coalesce("handed", F.lit(0.0))).alias("score"))
        scores = scores.checkpoint()
        change = scores.join(before.select("user", F.col("score").alias("before")), "user").agg(F.max(1 - F.col("before") / F.col("score"))).first()[0]
        if change is None or change <= TOLERANCE:
            break
    total = scores.agg(F.sum("score")).scalar()
    return scores.select(F.col("user").alias("userId"), S.ANSWER_COUNT, (F.col("score") / total).alias("score"))
