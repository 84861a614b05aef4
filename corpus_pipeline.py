"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, documents, data folder). ``run`` writes every
stage's result as Parquet and reads it back for the next, so a stage that is lost or
repeated never recomputes those before it. All stages but the last return documents
with their usual columns and a row number, which tells rows apart where ids are
missing or repeated. The source mix adds each document's turn and place, by which
packing orders the sequences. Further columns of the given documents are left out,
whatever their names.
"""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagpulse.llm.near_duplicates import near_duplicate_groups
from tagpulse.llm.packing import TOKENIZER, pack_documents
from tagpulse.llm.repeated_passages import clean_text, runs_held_earlier
from tagpulse.llm.source_mixing import mix_sources
from tagpulse.llm.toxicity import TOXIC_FROM, learn_toxicity, toxicity_score
from tagpulse.llm.words import read_table
from tagpulse.session import scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Columns that the stages add; no table of documents should use these names.
ROW, TURN, PLACE = "_pipeline_row", "_mix_turn", "_mix_place"


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with their saved row numbers; documents without any are numbered and saved."""
    if ROW in docs.columns:
        return docs.select(*COLUMNS, ROW)
    path = scratch_path(spark, "numbered")
    docs.select(*COLUMNS, F.monotonically_increasing_id().alias(ROW)).write.parquet(path)
    return spark.read.parquet(path)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, does not reject."""
    score = toxicity_score(learn_toxicity(docs, read_table(spark, sf_dir, "labels")))
    return docs.select(*COLUMNS).filter(score("text") < TOXIC_FROM).withColumn(ROW, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, or any if none has an id."""
    docs = numbered(spark, docs)
    groups = near_duplicate_groups(docs.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW))[ROW]
    kept = docs.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(first.alias(ROW)).select(ROW)
    return docs.join(kept, ROW, "left_semi").select(*COLUMNS, ROW)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that earlier ones hold."""
    docs = numbered(spark, docs)
    joined = docs.join(runs_held_earlier(docs), "doc_id", "left")
    cleaned = joined.withColumn("text", clean_text("text", "elsewhere")["text"])
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS, ROW)


def order_by_mix(spark: SparkSession, docs: DataFrame, sf_dir: str, weights: dict[str, float] | None = None) -> DataFrame:
    """All documents with their turn and place in the mix of sources, in that order."""
    docs = numbered(spark, docs)
    places = mix_sources(docs, weights, keep=(ROW,)).select(ROW, F.col("turn").alias(TURN), F.col("place").alias(PLACE))
    return docs.join(places, ROW).orderBy(TURN, PLACE, "doc_id", ROW).select(*COLUMNS, ROW, TURN, PLACE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their places in training sequences, which follow the mix."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), order=(TURN, PLACE) if TURN in docs.columns else ())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", order_by_mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the packed pieces are returned."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
