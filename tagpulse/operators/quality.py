"""Consistency checks on loaded posts, and keeping one current row per question.

The reports count posts as delivered; these checks show where the delivery
disagrees with itself (dangling ids, declared counts that differ from the
answers present, repeated ids) so a data team can weigh the reports.

Inputs are the loaded tables ``question_posts`` (qid, tags, creation_date,
view_count, answer_count, accepted_answer_id, owner_user_id, ...) and
``answer_posts`` (aid, parent_id, creation_date, owner_user_id, ...). Per-key
sides are reduced (distinct or aggregated) before every join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.time import epoch_millis


def orphan_answers(question_posts: DataFrame, answer_posts: DataFrame) -> DataFrame:
    """Answer rows whose ``parent_id`` matches no loaded question (repeats kept)."""
    qids = question_posts.select(F.col("qid").alias("parent_id")).distinct()
    return answer_posts.select("aid", "parent_id").join(qids, "parent_id", "left_anti") \
        .select("aid", "parent_id")


def accepted_answer_check(question_posts: DataFrame, answer_posts: DataFrame) -> DataFrame:
    """Question rows whose accepted id is ``missing`` or filed under ``other_question``.

    One output row per question row found wanting, so repeated rows repeat.
    """
    parents = (answer_posts.groupBy(F.col("aid").alias("accepted_answer_id"))
               .agg(F.collect_set("parent_id").alias("_parents")))
    accepted = question_posts.filter(F.col("accepted_answer_id").isNotNull()) \
        .select("qid", "accepted_answer_id")
    status = (F.when(F.col("_parents").isNull(), F.lit("missing"))
              .when(~F.array_contains("_parents", F.col("qid")), F.lit("other_question")))
    return (accepted.join(parents, "accepted_answer_id", "left")
            .select("qid", "accepted_answer_id", status.alias("status"))
            .filter(F.col("status").isNotNull()))


def answer_count_mismatch(question_posts: DataFrame, answer_posts: DataFrame) -> DataFrame:
    """Distinct (qid, declared count) pairs whose count differs from the distinct answers present."""
    actual = (answer_posts.groupBy(F.col("parent_id").alias("qid"))
              .agg(F.count_distinct("aid").alias("_actual")))
    declared = question_posts.select("qid", F.col("answer_count").alias("declared")).distinct()
    joined = declared.join(actual, "qid", "left")
    return (joined.select("qid", "declared", F.coalesce("_actual", F.lit(0)).cast("bigint").alias("actual"))
            .filter(~F.col("declared").eqNullSafe(F.col("actual"))))


def answers_before_question(question_posts: DataFrame, answer_posts: DataFrame) -> DataFrame:
    """Distinct (aid, qid, delayMs) where an answer is dated before its question."""
    a_type = answer_posts.schema["creation_date"].dataType
    q_type = question_posts.schema["creation_date"].dataType
    answers = answer_posts.select(
        "aid", F.col("parent_id").alias("qid"),
        epoch_millis(F.col("creation_date"), a_type).alias("_a_ms")).distinct()
    questions = question_posts.select(
        "qid", epoch_millis(F.col("creation_date"), q_type).alias("_q_ms")).distinct()
    return (answers.join(questions, "qid")
            .select("aid", "qid", (F.col("_a_ms") - F.col("_q_ms")).alias("delayMs"))
            .filter(F.col("delayMs") < 0)
            .distinct())


def _repeated(table: DataFrame, id_col: str, source: str) -> DataFrame:
    whole_row = F.struct(*[F.col(c) for c in table.columns])
    return (table.groupBy(F.col(id_col).alias("id"))
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(whole_row).alias("versions"))
            .filter(F.col("copies") > 1)
            .select(F.lit(source).alias("source"), "id", "copies", "versions"))


def repeated_post_rows(question_posts: DataFrame, answer_posts: DataFrame) -> DataFrame:
    """Ids loaded more than once per table, with copy and distinct-version counts.

    ``versions`` counts distinct whole rows (nulls compare equal); 1 means the
    copies are exact repeats.
    """
    return _repeated(question_posts, "qid", "question_posts").unionByName(
        _repeated(answer_posts, "aid", "answer_posts"))


def upsert_questions(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """One current row per ``qid`` after merging ``incoming`` rows into ``current``.

    Sites re-deliver a question when it changes, so an incoming row replaces the
    stored one. Among rows that come in together, the one with the most views,
    then the most answers is current, as counts mostly grow; the remaining columns
    break any tie so the choice is deterministic. ``max`` over
    a struct is an ordinary partial aggregate, so a question delivered very many
    times does not gather its copies in one task.
    """
    columns = incoming.columns
    rows = incoming.withColumn("_arrived", F.lit(1))
    if current is not None:
        rows = rows.unionByName(current.withColumn("_arrived", F.lit(0)))
    others = [c for c in columns if c not in ("qid", "view_count", "answer_count")]
    version = F.struct("_arrived", "view_count", "answer_count", *others)
    latest = rows.groupBy("qid").agg(F.max(version).alias("_v"))
    return latest.select(*["qid" if c == "qid" else F.col(f"_v.{c}").alias(c) for c in columns])
