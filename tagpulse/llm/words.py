"""What the text operators share: word splitting, word hashes, tables, saved steps.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. ``split_words`` cuts words inside Spark;
``find_words`` cuts and hashes those of a whole batch of texts with numpy.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
GAP_CHARACTERS = " \t\n\x0b\x0c\r"

_IS_GAP = np.isin(np.arange(256), [ord(c) for c in GAP_CHARACTERS])
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[ord("A") + np.arange(26)] += 32
_LONGEST_POWER = 1 << 16
_SLICE_BYTES = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, base, dtype=np.uint64))


_POWERS = _powers(0x9E3779B97F4A7C15, _LONGEST_POWER)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def split_words(text: Column) -> Column:
    """The words of a text as an array, inside Spark; null for a null text."""
    return F.array_remove(F.split(text, WORD_GAP), "")


def stable_part(key: Column, parts: int) -> Column:
    """A number below ``parts`` that depends only on the id, the same on every run."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Words(NamedTuple):
    """All words of some texts in order. ``text`` joins the texts' bytes, a line feed after each."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    text_starts: np.ndarray


def find_words(texts) -> Words:
    """Places and 64-bit hashes of all words, and each text's number of words.

    For the hashes A-Z count as a-z; a missing text has no words. Bytes are taken in
    slices that end between words, so memory beyond the text itself stays small however
    long a text is.
    """
    encoded = [t.encode() if isinstance(t, str) else b"" for t in texts]
    joined = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    text_starts = np.concatenate(([0], np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1)))
    found, at = [np.empty((3, 0), np.int64)], 0
    while at < len(joined):
        end = min(at + _SLICE_BYTES, len(joined))
        while end < len(joined) and not (gaps := _IS_GAP[joined[end - 1:end - 1 + _SLICE_BYTES]]).any():
            end += _SLICE_BYTES
        end = end + int(gaps.argmax()) if end < len(joined) else len(joined)
        part = joined[at:end]
        gap = _IS_GAP[part]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True]))))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        if len(starts):
            letters = _LOWER[part[~gap]]
            begins = np.cumsum(lengths) - lengths
            place = np.arange(len(letters)) - np.repeat(begins, lengths)
            letters *= _POWERS[place % _LONGEST_POWER]
            hashes = mix(np.add.reduceat(letters, begins) + lengths.astype(np.uint64))
            found.append(np.stack((starts + at, starts + lengths + at, hashes.view(np.int64))))
        at = end
    starts, ends, hashes = np.concatenate(found, axis=1)
    return Words(joined, starts, ends, hashes.view(np.uint64), np.diff(np.searchsorted(starts, text_starts)), text_starts)


def hash_words(texts) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts`` in order, and each text's number of words."""
    words = find_words(texts)
    return words.hashes, words.counts


def text_slices(texts, most_bytes: int = 4 << 20):
    """Ranges (first, end) of ``texts`` of about ``most_bytes`` each, one text at least."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) if isinstance(text, str) else 0
        if size >= most_bytes:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def save_step(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from the shared checkpoint folder.

    The folder is the one the cluster names in ``spark.checkpoint.dir``, which all
    executors reach, so the step survives the loss of any of them.
    """
    from tagpulse.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint()


def join_counted(rows: DataFrame, table: DataFrame, key: list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, also where a few keys hold most of the rows.

    ``table`` has each key once, and ``count`` says how many rows have it. A key with more
    than a thousandth of all these rows is too much for one task; there are less than a
    thousand such keys, so they travel to the rows. Both sides are read twice: save them first.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    often = F.col(count) * 1000 > total
    frequent = F.broadcast(table.filter(often))
    others = rows.join(F.broadcast(table.filter(often).select(key)), key, "left_anti").join(table.filter(~often), key)
    return rows.join(frequent, key).unionByName(others)
