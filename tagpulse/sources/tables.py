"""Loaded post tables -> canonical question and answer rows.

``question_posts`` holds one row per question as delivered (tags still raw
text, re-deliveries included); ``answer_posts`` one row per answer. Nothing is
de-duplicated here: a repeated row counts again in every report, which keeps
the reports a faithful function of what was loaded. Use
:func:`tagpulse.operators.quality.upsert_questions` first when one current row
per question is wanted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse import schema as S
from tagpulse.functions.tags import tag_array
from tagpulse.functions.time import epoch_millis, month_bucket

QUESTION_TAG_ROW_COLUMNS = [
    "qid", "tag", "month", "q_ms", "answer_count", "accepted_answer_id", "view_count", "owner_user_id",
]


# Declared schemas of the loaded tables: reading with them skips footer-based
# schema inference, which over many files is a job of its own.
_QUESTION_COLUMNS = ("qid bigint, title string, tags string, creation_date timestamp_ntz, "
                     "view_count bigint, answer_count bigint, accepted_answer_id bigint, "
                     "owner_user_id bigint, score int")
TABLE_SCHEMAS = {
    "question_posts": _QUESTION_COLUMNS,
    "question_deliveries": f"arrival bigint, delivery bigint, {_QUESTION_COLUMNS}",
    "answer_posts": "aid bigint, parent_id bigint, creation_date timestamp_ntz, owner_user_id bigint, score int",
    "post_xml": "value string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` under ``data_dir`` (declared schema when known)."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def question_tag_rows(question_posts: DataFrame) -> DataFrame:
    """One row per question row and tag, with month bucket and UTC epoch milliseconds.

    Rows whose tag text is a single character cannot be cut and are dropped.
    """
    created = question_posts.schema["creation_date"].dataType
    return question_posts.select(
        "qid",
        F.explode(tag_array(F.col("tags"))).alias("tag"),
        month_bucket(F.col("creation_date"), created).alias("month"),
        epoch_millis(F.col("creation_date"), created).alias("q_ms"),
        "answer_count",
        "accepted_answer_id",
        "view_count",
        "owner_user_id",
    )


def questions_from_posts(question_posts: DataFrame) -> DataFrame:
    """Canonical question rows (:data:`tagpulse.schema.QUESTION_COLUMNS`) from ``question_posts``."""
    qt = question_tag_rows(question_posts)
    return qt.select(
        F.col("qid").alias(S.QID),
        F.col("answer_count").alias(S.ANSWER_COUNT),
        F.col("accepted_answer_id").alias(S.ACCEPTED_ANSWER_ID),
        F.col("view_count").alias(S.VIEW_COUNT),
        F.col("tag").alias(S.TAG),
        F.col("month").alias(S.MONTH),
        F.col("q_ms").alias(S.Q_TIMESTAMP),
        F.col("owner_user_id").alias(S.Q_OWNER),
    )


def answers_from_posts(answer_posts: DataFrame) -> DataFrame:
    """Canonical answer rows (:data:`tagpulse.schema.ANSWER_COLUMNS`) from ``answer_posts``."""
    created = answer_posts.schema["creation_date"].dataType
    return answer_posts.select(
        F.col("aid").alias(S.AID),
        F.col("parent_id").alias(S.PARENT_ID),
        month_bucket(F.col("creation_date"), created).alias(S.MONTH),
        epoch_millis(F.col("creation_date"), created).alias(S.A_TIMESTAMP),
        F.col("owner_user_id").alias(S.A_OWNER),
    )
