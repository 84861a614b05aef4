"""Pack documents into training sequences of fixed length with little padding.

A document longer than a sequence fills whole sequences; its last, shorter piece is
packed with those of other documents. How many sequences to fill with which mix of
piece lengths is a cutting-stock problem over the histogram of lengths. It is solved by
column generation: a linear program chooses among patterns (a mix of lengths that fits
one sequence), and a knapsack over the program's prices finds the pattern that would
help most, until none does. The program's fractions are rounded down, and the few
pieces left are packed first-fit. The sequences of all patterns alternate evenly. Last,
pieces of equal length class are ranked, in the order of the documents if they have one,
and dealt to the places for them; so the sequences follow the documents' order as closely
as the lengths allow.

The histogram has at most ``SEQUENCE // STEP`` classes however many documents there
are, so only the numbering and the dealing grow with the corpus, and those run in Spark.
"""

import os
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tagpulse.llm.words import read_table, save_step, text_slices

TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE = 2048
STEP = 16
PARTS = 256


_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RARE = re.compile("[\x1c-\x1f\x85\u0520-\U0010ffff]")


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary by bytes: it spells visible Latin-1 bytes as themselves, the others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(map(byte_of.get, token)): i for token, i in vocabulary.items()}


class TextEncoder:
    """Encodes texts with a byte-level tokenizer.

    Most texts go through a faster library with the same vocabulary. Texts that hold a
    special token, or characters that the two might class differently (rare white space,
    letters beyond Latin, Greek and Cyrillic), go through the tokenizer itself.
    """

    def __init__(self, tokenizer: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        vocabulary = {t: i for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if t not in self.special}
        self.fast = tiktoken.Encoding("same", pat_str=_PATTERN, mergeable_ranks=_byte_ranks(vocabulary), special_tokens={})

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        if any(token in text for token in self.special) or _RARE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.fast.encode_to_numpy(text).astype("<u4", copy=False).tobytes()


def token_pieces(docs: DataFrame, tokenizer_path: str, order: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens): each document's ids and end mark, cut at sequence length.

    The columns named in ``order`` (whole numbers) are returned with every piece.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(tokenizer)
        end_mark = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for first, end in text_slices(batch["text"].to_numpy()):
                rows = []
                part = batch.iloc[first:end]
                for doc, text, *at_order in zip(part["doc_id"], part["text"], *(part[c] for c in order)):
                    ids = encoder.encode(text) + end_mark
                    n = len(ids) // 4
                    rows += [(doc, at, min(SEQUENCE, n - at), zlib.crc32(ids[4 * at:4 * (at + SEQUENCE)]), n, *at_order) for at in range(0, n, SEQUENCE)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", *order])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *order)
    return texts.mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long" + "".join(f", {c} long" for c in order))


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable mix of sizes that fits, by dynamic programming over the room left."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fits = np.searchsorted(sizes, room, side="right")
        if fits:
            gains = value[room - sizes[:fits]] + prices[:fits]
            if gains[i := int(gains.argmax())] > value[room] + 1e-12:
                value[room], choice[room] = gains[i], i
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return value[capacity], pattern


def plan_patterns(demand: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(number of sequences, {size: pieces in each}) that hold ``demand`` {size: pieces} exactly."""
    sizes = np.array(sorted(demand))
    wanted = np.array([demand[s] for s in sizes], float)
    if not len(sizes):
        return []
    patterns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    # Plain sums: the matrices are small, and threads of a linear-algebra library do not suit Spark's driver.
    times_vector = lambda matrix, vector: (matrix * vector).sum(axis=1)
    for _ in range(20 * len(sizes)):
        prices = inverse.sum(axis=0)
        worth, pattern = best_pattern(sizes, prices, capacity)
        if worth < 1.0005:  # the program is within 0.05 % of its optimum
            break
        used, direction = times_vector(inverse, wanted), times_vector(inverse, pattern)
        ratios = np.where(direction > 1e-9, np.maximum(used, 0) / np.where(direction > 1e-9, direction, 1), np.inf)
        out = int(ratios.argmin())
        patterns[:, out] = pattern
        pivot = inverse[out] / direction[out]
        inverse -= np.outer(direction, pivot)
        inverse[out] = pivot
    times = np.maximum(0, np.floor(times_vector(inverse, wanted) + 1e-6)).astype(int)
    plan = [(int(n), {int(s): int(k) for s, k in zip(sizes, column) if k}) for n, column in zip(times, patterns.T) if n]
    left = np.maximum(0, (wanted - times_vector(patterns, times)).round()).astype(int)
    while left.any():
        room, mix = capacity, {}
        for i in range(len(sizes) - 1, -1, -1):
            if left[i] > 0 and (k := min(left[i], room // sizes[i])):
                mix[int(sizes[i])] = int(k)
                left[i] -= k
                room -= k * sizes[i]
        plan.append((1, mix))
    return plan


def number_places(spark: SparkSession, plan: list[tuple[int, dict[int, int]]]) -> DataFrame:
    """(size, rank, sequence_id): the sequence that holds each rank of a size, when patterns alternate evenly.

    Sequence k of the n with one pattern comes at the moment (k + 1/2) / n; sequences are
    numbered by their moments, and each size's ranks are dealt in that order.
    """
    times = np.array([n for n, _ in plan], np.int64)
    sizes = sorted({size for _, pattern in plan for size in pattern})
    each = np.array([[pattern.get(size, 0) for size in sizes] for _, pattern in plan], np.int64).reshape(len(plan), len(sizes))
    first = np.cumsum(times) - times

    def run(batches):
        for batch in batches:
            which = batch["id"].to_numpy()
            of = np.searchsorted(first, which, side="right") - 1
            moment = 2 * (which - first[of]) + 1
            number, before = np.zeros(len(which), np.int64), np.zeros((len(which), len(sizes)), np.int64)
            for q, n in enumerate(times):
                # Sequences of pattern q up to this moment; of two at the same moment, the earlier pattern's comes first.
                earlier = (moment * n + times[of] - (q >= of)) // (2 * times[of])
                number += earlier
                before += earlier[:, None] * each[q]
            row, column = np.nonzero(each[of])
            n_each = each[of[row], column]
            inside = np.arange(n_each.sum()) - np.repeat(np.cumsum(n_each) - n_each, n_each)
            yield pd.DataFrame({"size": np.repeat(np.array(sizes)[column], n_each), "rank": np.repeat(before[row, column], n_each) + inside,
                                "sequence_id": np.repeat(number[row], n_each)})

    return spark.range(int(times.sum())).mapInPandas(run, "size int, rank long, sequence_id long")


def pack_documents(docs: DataFrame, tokenizer_path: str, order: tuple[str, ...] = ()) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    doc_id, start and length (which of the document's ids, the end mark included), a
    CRC-32 of these ids, doc_tokens, sequence_id, and the offset there. A null text
    counts as empty and has the end mark alone. Every id lies in exactly one piece.
    Sequences follow the columns named in ``order``, whole numbers from 0 on of which the
    first rises evenly; without any, the order is random but the same on every run.
    """
    spark = docs.sparkSession
    key = F.xxhash64("doc_id", "start", "ids_crc32")
    part = F.pmod(key, F.lit(PARTS))
    if order:
        last = docs.agg(F.max(order[0])).first()[0] or 0
        key, part = F.struct(*order), F.floor(F.col(order[0]) / F.lit(last + 1) * PARTS)
    pieces = save_step(token_pieces(docs, tokenizer_path, order).withColumns(
        {"size": F.ceil(F.col("length") / STEP).cast("int"), "key": key, "part": part}).drop(*order))
    counts = save_step(pieces.groupBy("size", "part").agg(F.count("*").alias("n")))
    demand = {row["size"]: row["n"] for row in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    full = demand.pop(SEQUENCE // STEP, 0)
    places = number_places(spark, [*plan_patterns(demand, SEQUENCE // STEP), *([(full, {SEQUENCE // STEP: 1})] if full else [])])

    before = counts.select("size", "part", (F.sum("n").over(Window.partitionBy("size").orderBy("part")) - F.col("n")).alias("before"))
    in_part = F.row_number().over(Window.partitionBy("size", "part").orderBy("key", "doc_id", "start", "ids_crc32"))
    ranked = pieces.withColumn("in_part", in_part).join(before, ["size", "part"]).withColumn("rank", F.col("before") + F.col("in_part") - 1)
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return ranked.join(places, ["size", "rank"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids of the 50,257-token vocabulary in ``TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
