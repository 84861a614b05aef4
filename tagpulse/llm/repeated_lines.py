"""Remove lines that an earlier document holds, with an index that documents can leave again.

The index keeps three tables. ``references`` says which document holds which line,
``counts`` how many documents hold a line and which of them has the smallest id, and
``filters`` has cuckoo filters over the lines of several documents, one for each share
(shard) of all lines. To clean documents, their lines first pass the filters; the few that
may be repeated are then looked up in the exact counts, so a filter's mistakes change
nothing. A document that leaves takes its references along: its lines' counts fall, and a
line that only one document is left with leaves its filter. What remains is the index that
the remaining documents alone would give.

A line counts without the white space around it and with A-Z as a-z. Shorter lines than
``LEAST_CHARS`` characters are never removed. Lines are known by hashes of 128 bits.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tagpulse.llm.cuckoo_filter import add_keys, empty_filter, may_hold, remove_keys
from tagpulse.llm.words import GAP_CHARACTERS, join_counted, read_table, save_step

LEAST_CHARS = 10
#: Lines in each filter when the filters are made; they are made anew at four times as many.
SHARD_LINES = 1 << 20
KEY = ["line", "more"]
_TABLES = {"references": "line long, more long, doc_id long", "counts": "line long, more long, n long, keeper long", "filters": "shard long, slots binary"}


def _line_key(line: str) -> bytes | None:
    """The hash by which a line is known, or None for a line that is too short to count."""
    line = line.strip(GAP_CHARACTERS)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= LEAST_CHARS else None


def _list_lines(batches):
    for batch in batches:
        keys = [{key for line in text.split("\n") if (key := _line_key(line))} for text in batch["text"]]
        both = np.frombuffer(b"".join(key for of_text in keys for key in of_text), np.int64).reshape(-1, 2)
        yield pd.DataFrame({"line": both[:, 0], "more": both[:, 1], "doc_id": np.repeat(batch["doc_id"].to_numpy(), list(map(len, keys)))})


def _references(docs: DataFrame) -> DataFrame:
    texts = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return save_step(texts.mapInPandas(_list_lines, _TABLES["references"]).distinct())


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy(KEY).agg(F.count("*").alias("n"), F.min("doc_id").alias("keeper"))


class LineIndex(NamedTuple):
    """Which documents hold which lines; changes return a new index and leave the old one whole."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> "LineIndex":
        return cls(*(spark.createDataFrame([], schema) for schema in _TABLES.values()))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "LineIndex":
        return cls(*(spark.read.schema(schema).parquet(f"{folder}/{name}") for name, schema in _TABLES.items()))

    def write(self, folder: str) -> None:
        """Store the index in a new folder."""
        for name, table in zip(_TABLES, self):
            table.write.parquet(f"{folder}/{name}")

    def add(self, docs: DataFrame) -> "LineIndex":
        """The index with further documents, whose ids it must not have yet."""
        new = _references(docs)
        before = self.counts.withColumn("before", F.col("n"))
        counts = save_step(before.unionByName(_counted(new).withColumn("before", F.lit(0).cast("long"))).groupBy(KEY).agg(
            F.sum("n").alias("n"), F.min("keeper").alias("keeper"), F.sum("before").alias("before")))
        return self._with(self.references.unionByName(new), counts)

    def remove(self, doc_ids: DataFrame) -> "LineIndex":
        """The index without the documents listed in the column doc_id of ``doc_ids``."""
        ids = doc_ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
        touched = self.references.join(ids, "doc_id", "left_semi").select(KEY).distinct()
        left = save_step(self.references.join(ids, "doc_id", "left_anti"))
        before = save_step(self.counts.join(touched.withColumn("touched", F.lit(True)), KEY, "left"))
        again = _counted(join_counted(left, before.filter("touched").select(*KEY, F.col("n").alias("before")), KEY, "before").select(left.columns))
        counts = before.filter("touched is null").select(*KEY, "n", "keeper", F.col("n").alias("before")).unionByName(
            before.filter("touched").select(*KEY, F.col("n").alias("before")).join(again, KEY, "left").select(
                *KEY, F.coalesce("n", F.lit(0)).alias("n"), "keeper", "before"))
        return self._with(left, save_step(counts))

    def _with(self, references: DataFrame, counts: DataFrame) -> "LineIndex":
        """The new index from its references and its counts now and ``before``."""
        repeated, shards = counts.filter("n > 1").count(), self.filters.count()
        changed = counts.filter("(n > 1) != (before > 1)").select("line", (F.col("n") > 1).alias("enters"))
        filters = self.filters
        if not shards or repeated > 4 * shards * SHARD_LINES:
            shards = 1 + repeated // SHARD_LINES
            filters = references.sparkSession.range(shards).select(F.col("id").alias("shard"), F.lit(b"").alias("slots"))
            changed = counts.filter("n > 1").select("line", F.lit(True).alias("enters"))
        filters = changed.withColumn("shard", F.pmod("line", F.lit(shards))).groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(_change_filter, _TABLES["filters"])
        # A filter whose lines no longer fit comes back empty-handed and is made from all its lines.
        filters = save_step(filters)
        outgrown = filters.filter("slots is null").select("shard")
        if not outgrown.isEmpty():
            of_shard = counts.filter("n > 1").select("line", F.lit(True).alias("enters"), F.pmod("line", F.lit(shards)).alias("shard")).join(F.broadcast(outgrown), "shard")
            anew = outgrown.withColumn("slots", F.lit(b""))
            filters = save_step(filters.filter("slots is not null").unionByName(
                of_shard.groupBy("shard").cogroup(anew.groupBy("shard")).applyInPandas(_change_filter, _TABLES["filters"])))
        return LineIndex(references, counts.filter("n > 0").drop("before"), filters)

    def repeated_lines(self, references: DataFrame) -> DataFrame:
        """(line, more, n, keeper) for the lines among ``references`` that several documents of the index hold.

        ``n`` counts the references given. Each line passes its filter first.
        """
        shards, lines = self.filters.count(), references.groupBy(KEY).agg(F.count("*").alias("n"))
        copies = 1 + references.count() // (4 * max(shards, 1) * SHARD_LINES)
        asked = lines.withColumns({"shard": F.pmod("line", F.lit(max(shards, 1))), "part": F.pmod("more", F.lit(copies))})
        filters = self.filters.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
        passed = asked.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part")).applyInPandas(_pass_filter, "line long, more long, n long")
        return passed.join(self.counts.filter("n > 1").select(*KEY, "keeper"), KEY)

    def clean(self, docs: DataFrame) -> DataFrame:
        """One row per document: doc_id, text without repeated lines, n_lines (before) and n_dropped.

        A line of several documents of the index stays only up to the one with the smallest
        id. The other lines stay, joined by line feeds. A null text counts as empty, which is
        one line. Rows with equal ids count as one document; a row without an id keeps all.
        """
        references = _references(docs)
        dropped = join_counted(references, save_step(self.repeated_lines(references)), KEY, "n").filter("doc_id > keeper")
        of_document = dropped.groupBy("doc_id").agg(F.collect_list("line").alias("dropped"))
        texts = docs.select("doc_id", "text").join(of_document, "doc_id", "left")
        return texts.select("doc_id", _without_lines("text", "dropped").alias("cleaned")).select("doc_id", "cleaned.*")


def _change_filter(changes: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    lines, enters = changes["line"].to_numpy(np.int64), changes["enters"].to_numpy(bool)
    shard = (filters if len(filters) else changes)["shard"].iloc[0]
    slots = filters["slots"].iloc[0] if len(filters) else b""
    table = np.frombuffer(slots, np.uint16).reshape(-1, 4).copy() if slots else empty_filter(2 * enters.sum())
    remove_keys(table, lines[~enters])
    fits = np.count_nonzero(table) + enters.sum() <= 0.85 * table.size and add_keys(table, lines[enters])
    return pd.DataFrame({"shard": [shard], "slots": [table.tobytes() if fits else None]})


def _pass_filter(lines: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if not len(lines) or not len(filters):
        return lines.iloc[:0][[*KEY, "n"]]
    table = np.frombuffer(filters["slots"].iloc[0], np.uint16).reshape(-1, 4)
    return lines[may_hold(table, lines["line"].to_numpy(np.int64))][[*KEY, "n"]]


@F.pandas_udf(T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    def clean(text, keys):
        lines = text.split("\n") if text else [""]
        if keys is None:
            return text or "", len(lines), 0
        keys = set(keys.tolist())
        kept = [line for line in lines if not ((key := _line_key(line)) and int.from_bytes(key[:8], "little", signed=True) in keys)]
        return "\n".join(kept), len(lines), len(lines) - len(kept)

    return pd.DataFrame([clean(*pair) for pair in zip(texts, dropped)], columns=["text", "n_lines", "n_dropped"])


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document because an earlier one holds them, and a digest of what is kept."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = LineIndex.empty(spark).add(docs).clean(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
