"""Toxicity scores from a sparse logistic regression over hashed words and word pairs.

Features are the words of a text, their first letters (a crude stem, so that endings and
punctuation matter less), its pairs of neighbouring words and its pairs with one word
between, hashed into a fixed number of slots. The weights are learned by
FTRL-proximal: each weight has a learning rate of its own that falls with what it has
seen, and an L1 penalty keeps all but the telling ones at exactly zero, so the model is
small enough to travel with every task. A text counts a feature once, which lets one
insult in a long text weigh as much as in a short one.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tagpulse.llm.words import find_words, mix, read_table, stable_part, text_slices

SLOTS = 1 << 20
#: Labelled documents to learn from, at most; they are chosen by a hash of their ids.
MOST_TRAINING_DOCUMENTS = 20_000
PASSES = 3
STEM_BYTES = 4
RATE, RATE_OFFSET, L1, L2 = 0.3, 1.0, 3.0, 0.1
HELD_OUT_PARTS = 5
TOXIC_FROM = 0.5
#: Text whose features are found at once; they take about a hundred times its size.
SLICE_BYTES = 1 << 20
#: How many times an example counts; toxic texts are few.
EXAMPLE_WEIGHT = (1, 2)


def text_features(texts) -> tuple[np.ndarray, np.ndarray]:
    """(text number, slot) of every word, stem, neighbouring pair and pair around one word."""
    found = find_words(texts)
    words, owner = found.hashes, np.repeat(np.arange(len(found.counts)), found.counts)
    stems = np.zeros(len(words), np.uint64)
    for k in range(STEM_BYTES):
        letter = found.text[np.minimum(found.starts + k, found.ends - 1)]
        stems = stems * np.uint64(256) + np.where((letter >= ord("A")) & (letter <= ord("Z")), letter + 32, letter)
    owners, slots = [owner, owner], [words, mix(stems)]
    for apart in (1, 2):
        same = owner[apart:] == owner[:-apart]
        owners.append(owner[apart:][same])
        slots.append(mix(words[:-apart][same] * np.uint64(2 * apart + 1) + words[apart:][same]))
    return np.concatenate(owners), (np.concatenate(slots) % np.uint64(SLOTS)).astype(np.int64)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_weights(examples: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights by FTRL-proximal over (slots, label) examples; the last weight is the constant."""
    lean, seen = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at):
        z = lean[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((RATE_OFFSET + np.sqrt(seen[at])) / RATE + L2))

    for _ in range(PASSES):
        for slots, label in examples:
            at = np.append(slots, SLOTS)
            now = weights(at)
            slope = EXAMPLE_WEIGHT[label] * (_sigmoid(now.sum()) - label)
            squared = slope * slope
            lean[at] += slope - (np.sqrt(seen[at] + squared) - np.sqrt(seen[at])) / RATE * now
            seen[at] += squared
    return weights(np.arange(SLOTS + 1))


def _fit(batches):
    examples = []
    for batch in batches:
        for first, end in text_slices(batch["text"].to_numpy(), SLICE_BYTES):
            owner, slots = text_features(batch["text"].iloc[first:end])
            keys = np.unique(owner * SLOTS + slots)
            bounds = np.searchsorted(keys, np.arange(end - first + 1) * SLOTS)
            slots = (keys % SLOTS).astype(np.int32)
            examples += [(slots[a:b], int(label > 0)) for a, b, label in zip(bounds, bounds[1:], batch["toxic"].iloc[first:end])]
    weights = fit_weights(examples)
    slots = np.flatnonzero(weights)
    yield pd.DataFrame({"slot": slots, "weight": weights[slots]})


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> dict[int, float]:
    """The non-zero weights by slot, learned from labelled documents that are not held out.

    Learning takes one task, over ``MOST_TRAINING_DOCUMENTS`` documents at most. Labels
    without a value are left out; without any labels there are no weights.
    """
    usable = labels.filter(F.col("toxic").isNotNull() & (stable_part(F.col("doc_id"), HELD_OUT_PARTS) != 0)).select("doc_id", "toxic")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "toxic").limit(MOST_TRAINING_DOCUMENTS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text")
    return {row["slot"]: row["weight"] for row in ordered.select("text", "toxic").mapInPandas(_fit, "slot long, weight double").collect()}


def toxicity_score(weights: dict[int, float]):
    """A column function of texts: their toxicity from 0 to 1, also for null and empty texts."""
    slots, values = np.array(list(weights), np.int64), np.array(list(weights.values()))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros(SLOTS + 1)
        dense[slots] = values
        for texts in batches:
            totals = [np.empty(0)]
            for first, end in text_slices(texts.to_numpy(), SLICE_BYTES):
                owner, found = text_features(texts.iloc[first:end])
                telling = dense[found] != 0
                keys = np.unique(owner[telling] * SLOTS + found[telling])
                totals.append(np.bincount(keys // SLOTS, dense[keys % SLOTS], end - first) + dense[SLOTS])
            yield pd.Series(_sigmoid(np.concatenate(totals)))
    return score


def score_toxicity(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """One row per document: doc_id, held_out, score from 0 to 1, and predicted (1 from 0.5 on)."""
    scored = docs.select("doc_id", toxicity_score(weights)("text").alias("score"))
    held_out = F.coalesce(stable_part(F.col("doc_id"), HELD_OUT_PARTS) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the table of labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, learn_toxicity(docs, read_table(spark, data_dir, "labels")))
