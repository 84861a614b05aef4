"""Interleave sources so that every stretch of the corpus follows the target weights.

Each source's documents form blocks of about equal size. By its weight w, a source
should have received w * t blocks after t turns; so its block number i may come no
earlier than turn i / w and must have come by turn (i + 1) / w. Of the sources whose
next block may come, the one with the earliest deadline gets the turn (Pfair
scheduling), which keeps each source within less than one block of its due at every
moment, however long the corpus is: dues follow from the exact weights.

When a source runs out, the others share its turns by their weights and keep what they
are owed; from then on they stay within two blocks of their shares among themselves.

The turns are dealt one after the other before the documents are placed. Blocks grow
with a very large corpus, so that there are never more than about ``MOST_TURNS`` of them
and dealing takes seconds and some hundred megabytes at any size.
"""

import heapq
from array import array
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tagpulse.llm.words import read_table, save_step

BLOCK_CHARS = 100_000
MOST_TURNS = 2_000_000
TEMPERATURE = 0.5
PARTS = 1024
#: Bits after the point of what a source has been owed when another one runs out.
FINE = 40


def _exact(weight: float) -> Fraction:
    """The fraction that a weight such as 1/3 stands for, or else the number as written."""
    near = Fraction(weight).limit_denominator(10_000)
    return near if float(near) == weight else Fraction(repr(float(weight)))


def deal_turns(weights: list[float], blocks: list[int]) -> array:
    """The number of the source that has each turn, until every source has had all its blocks.

    Sources of weight 0 come after all others and alternate.
    """
    exact = [_exact(w) for w in weights]
    order, had, owed = array("i"), [0] * len(weights), [0] * len(weights)
    for active in ([i for i, w in enumerate(exact) if w > 0 and blocks[i]], [i for i, w in enumerate(exact) if w <= 0 and blocks[i]]):
        share = {i: exact[i] if exact[i] > 0 else Fraction(1) for i in active}
        scale = np.lcm.reduce([1, *(w.denominator for w in share.values())], dtype=object)
        share = {i: int(w * scale) for i, w in share.items()}
        while share:
            whole, begin = sum(share.values()), len(order)
            # The turn from which a source is owed more than n blocks, and the one by which it is owed n + 1.
            release = lambda i, n: ((n << FINE) - owed[i]) * whole // (share[i] << FINE)
            deadline = lambda i, n: -((owed[i] - (n + 1 << FINE)) * whole // (share[i] << FINE))
            waiting, ready, turn = [(release(i, had[i]), i) for i in share], [], 0
            heapq.heapify(waiting)
            while True:
                while waiting and (waiting[0][0] <= turn or not ready):
                    _, i = heapq.heappop(waiting)
                    heapq.heappush(ready, (deadline(i, had[i]), i))
                _, i = heapq.heappop(ready)
                order.append(i)
                had[i] += 1
                turn += 1
                if had[i] == blocks[i]:
                    break
                heapq.heappush(waiting, (release(i, had[i]), i))
            for other, weight in share.items():
                owed[other] += (weight * (len(order) - begin) << FINE) // whole
            del share[i]
    return order


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS,
                keep: tuple[str, ...] = (), most_turns: int = MOST_TURNS) -> DataFrame:
    """(doc_id, source, block, turn, place): each document's place in the mixed corpus.

    Reading documents by turn, then place, gives the mix. ``weights`` names target
    weights by source; sources left out count 0 and come last. Without weights, a
    source's weight is the square root of its size, so that small sources are heard
    more than their size alone would allow. All documents appear exactly once; a null
    source counts as the source named by the empty string, and a null text has length 0.
    ``keep`` names further columns to return, such as a row number where ids repeat.
    Blocks have ``block_chars`` characters, or more where that would make more than
    ``most_turns`` blocks.
    """
    sized = docs.select("doc_id", *keep, F.coalesce("source", F.lit("")).alias("source"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64("doc_id", F.col("text").isNull()).alias("shuffled"))
    sized = save_step(sized.withColumn("part", F.pmod("shuffled", F.lit(PARTS))))
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("size"))
    before = parts.select("source", "part", (F.sum("size").over(Window.partitionBy("source").orderBy("part")) - F.col("size")).alias("before"))
    totals = parts.groupBy("source").agg(F.sum("size").alias("size")).orderBy("source").collect()
    block_chars = max(block_chars, sum(row["size"] for row in totals) // most_turns + 1)
    names = [row["source"] for row in totals]
    shares = [max(row["size"], 1) ** TEMPERATURE if weights is None else weights.get(row["source"], 0.0) for row in totals]
    order = np.frombuffer(deal_turns(shares, [row["size"] // block_chars + 1 for row in totals]), np.int32)
    by_source = np.argsort(order, kind="stable")
    counts = np.bincount(order, minlength=len(names))
    nth = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    of_turn = pa.DictionaryArray.from_arrays(pa.array(order[by_source]), pa.array(names, pa.string())).cast(pa.string())
    turns = docs.sparkSession.createDataFrame(pa.table({"source": of_turn, "block": pa.array(nth, pa.int64()), "turn": pa.array(by_source, pa.int64())}))

    in_part = Window.partitionBy("source", "part").orderBy("shuffled", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(in_part), F.lit(0))
    blocks = sized.join(before, ["source", "part"]).select("doc_id", *keep, "source", start.alias("place"), F.floor(start / block_chars).alias("block"))
    return blocks.join(turns, ["source", "block"]).select("doc_id", *keep, "source", "block", "turn", "place")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a mix of all sources."""
    return mix_sources(read_table(spark, data_dir, "documents"))
