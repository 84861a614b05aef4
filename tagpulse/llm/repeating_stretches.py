"""Find stretches of a text that repeat themselves: the same words over and over.

Such a stretch is a run: it has a period, the least distance at which all its words are
identical, and at least two periods fit into it. Broken crawls, stuck generators and
boilerplate loops leave them behind.

Words arrive one after the other or many at a time. Every completed block of a power of
two words becomes a catcher, which waits for its own words to come again at a distance
that makes a square, a passage said twice in a row. A square of period p holds a block of
about p / 4 words or more, so the catchers of one size serve the periods of one octave,
and each appended word is compared with two catchers of each size at most. Caught squares
of one period that touch merge into the run that holds them.

A text of n words takes about n * log(n) comparisons, made as array operations, and 8 bytes
of memory for each word and size of block.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tagpulse.llm.words import mix, text_slices

LEAST_WORDS = 12
_SLICE_CHARS = 1 << 20


def catcher_sizes(longest: int, least: int):
    """(k, first period, last period): blocks of 2 ** k words catch the squares of these periods."""
    size = lambda period: ((max(least - period, period) + 1) // 2).bit_length() - 1
    first = 1
    while max(2 * first, least) <= longest:
        k, last = size(first), first
        while last < least and size(last + 1) == k:
            last += 1
        if last >= least:
            last = (4 << k) - 2
        yield k, first, last
        first = last + 1


class SquareCatcher:
    """Runs of at least ``least`` words in a growing sequence of word hashes.

    ``longest`` bounds the length of the runs that can occur, where that is known.
    """

    def __init__(self, least: int = LEAST_WORDS, longest: int | None = None):
        self.least, self.longest = least, longest
        #: For each k, the hash of the 2 ** k words from every place on.
        self.blocks = [np.empty(0, np.uint64)]
        self.caught = [np.empty((3, 0), np.int64)]

    def append(self, words: np.ndarray) -> None:
        """Take in further words and compare them with the catchers that wait for them."""
        compared = [len(block) for block in self.blocks]
        self.blocks[0] = np.concatenate((self.blocks[0], words))
        longest = min(len(self.blocks[0]), self.longest or len(self.blocks[0]))
        for k, first, last in catcher_sizes(longest, self.least):
            self._complete_blocks(k)
            blocks, size = self.blocks[k], 1 << k
            later = np.arange(compared[k] if k < len(compared) else 0, len(blocks))
            for back in range(-(-(last - first + 1) // size)):
                catcher = ((later - first) >> k << k) - back * size
                waiting = (catcher >= 0) & (later - catcher <= last)
                catcher, place = catcher[waiting], later[waiting]
                again = blocks[catcher] == blocks[place]
                self.caught.append(np.stack((place[again] - catcher[again], catcher[again], np.full(again.sum(), size))))

    def _complete_blocks(self, k: int) -> None:
        for level in range(1, k + 1):
            if level == len(self.blocks):
                self.blocks.append(np.empty(0, np.uint64))
            done, half, shorter = len(self.blocks[level]), 1 << (level - 1), self.blocks[level - 1]
            new = mix(shorter[done:max(done, len(shorter) - half)] * np.uint64(31) + shorter[done + half:])
            self.blocks[level] = np.concatenate((self.blocks[level], new))

    def _agreement(self, one: np.ndarray, other: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from two places on, or before them, are the same."""
        length, top = np.zeros(len(one), np.int64), len(self.blocks) - 1
        for k in range(top, -1, -1):
            blocks, size, again = self.blocks[k], 1 << k, True
            while again:
                shift = length if forward else -length - size
                a, b = one + shift, other + shift
                inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(blocks))
                inside[inside] = blocks[a[inside]] == blocks[b[inside]]
                length[inside] += size
                again = k == top and inside.any()
        return length

    def runs(self) -> np.ndarray:
        """(start, length, period) of every run so far, by start, then period."""
        period, begin, size = np.concatenate(self.caught, axis=1)
        order = np.lexsort((begin, period))
        period, begin, size = period[order], begin[order], size[order]
        follows = (np.diff(period, prepend=0) == 0) & (np.diff(begin, prepend=0) == size)
        period, begin = period[~follows], begin[~follows]
        start = begin - self._agreement(begin, begin + period, forward=False)
        end = begin + period + self._agreement(begin, begin + period, forward=True)
        whole = end - start >= np.maximum(self.least, 2 * period)
        found = np.unique(np.stack((start, end, period), axis=1)[whole], axis=0)
        # A run is caught at multiples of its period too; the least is its own.
        own = (np.diff(found[:, :2], axis=0, prepend=-1) != 0).any(axis=1)
        found = found[own]
        found[:, 1] -= found[:, 0]
        return found[np.lexsort((found[:, 2], found[:, 0]))]


def _find_runs(least_words: int):
    def describe(texts):
        words = [text.encode().split() if isinstance(text, str) else [] for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        # A mark that occurs nowhere else ends each text, so no run crosses it.
        marks = mix(np.arange(len(words), dtype=np.uint64) + np.uint64(1))
        hashes = np.fromiter((hash(word) for text in words for word in text), np.int64, counts.sum()).view(np.uint64)
        catcher = SquareCatcher(least_words, int(counts.max(initial=0)))
        catcher.append(np.insert(hashes, np.cumsum(counts), marks))
        runs = catcher.runs()
        begins = np.cumsum(counts + 1) - counts - 1
        bounds = np.searchsorted(runs[:, 0], np.append(begins, counts.sum() + len(words)))
        for text, begin, first, last in zip(words, begins, bounds, bounds[1:]):
            own = runs[first:last] - [begin, 0, 0]
            if len(own):
                kept = np.ones(len(text), bool)
                for start, length, period in own:
                    kept[start + period:start + length] = False
                text = [word for word, keep in zip(text, kept) if keep]
            yield own[:, 0], own[:, 1], own[:, 2], b" ".join(text).decode()

    def run(batches):
        for batch in batches:
            for first, end in text_slices(batch["text"].to_numpy(), _SLICE_CHARS):
                found = pd.DataFrame(describe(batch["text"].iloc[first:end]), columns=["start", "length", "period", "collapsed"])
                found.insert(0, "doc_id", batch["doc_id"].iloc[first:end].array)
                yield found
    return run


def find_repeating_stretches(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per document: doc_id, its runs and the text with each run cut to one period.

    ``runs`` lists start (word number from 0), length and period in words, by start, then
    period. ``collapsed`` joins the words that are left by single spaces. Words are compared
    exactly. A null or empty text has no runs and collapses to an empty text; every row is
    judged by itself, repeated ones too.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInPandas(
        _find_runs(least_words), f"doc_id {key}, start array<long>, length array<long>, period array<long>, collapsed string")
    return found.select("doc_id", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")


def _text_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def summarise_runs(found: DataFrame) -> DataFrame:
    """The number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the smaller period; its four
    columns are null where there is none. ``exponent_milli`` tells how often the period fits
    into the run, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        _text_digest(F.array_join(lines, "")).alias("runs_sha256"), _text_digest(F.col("collapsed")).alias("collapsed_sha256"))
