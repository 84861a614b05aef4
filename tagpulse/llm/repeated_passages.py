"""Remove passages that an earlier document, or the same one, already holds.

Every run of consecutive sentences that is just long enough (two sentences and
``SPAN_WORDS`` words at least) is hashed, both the run that begins with a sentence and
the one that ends with it, so a repeated passage is covered up to both of its ends.
Runs found in several documents stay in the document with the smallest id; elsewhere
the sentences they cover are removed. Within a document the first occurrence stays.

A sentence ends after ``.``, ``!`` or ``?``, at a line end, and before a word with a
capital: a passage pasted into the middle of a sentence thus starts a sentence of its
own. A word in 16, chosen by its hash, also starts one, and one in 4 where the last
``SPAN_WORDS`` words have none of these marks, as in chat or lower-case lists; so such
stretches are cut too, and equal stretches at equal places.

In scripts without spaces (Chinese, Japanese, Thai and their neighbours) every character
is taken as a word of its own that counts half, and their own stops end sentences.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tagpulse.llm.words import Words, find_words, mix, read_table, save_step, text_slices

SPAN_WORDS = 20
LEAST_SENTENCES = 2
#: Over how many join keys the places of a very frequent run are dealt.
DEALS = 1000
#: The longest run in sentences: each has half a word at least.
_MOST_SENTENCES = 2 * SPAN_WORDS + LEAST_SENTENCES
_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?"])
_WIDE_STOPS = [int.from_bytes(c.encode()) for c in "。！？｡"]


def _stands_alone(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a character of a script without spaces, or of its punctuation, begins at each place."""
    first, second = text[at], text[np.minimum(at + 1, len(text) - 1)]
    south_east = (first == 0xE0) & (second >= 0xB8) & (second <= 0xBB) | (first == 0xE1) & np.isin(second, [0x80, 0x81, 0x82, 0x9E, 0x9F])
    return south_east | (first >= 0xE3) & (first <= 0xE9) | (first == 0xEF) & (second >= 0xBC) & (second <= 0xBE)


def find_units(texts) -> Words:
    """The words of ``texts``, with each character of a script without spaces as a word of its own."""
    words = find_words(texts)
    text = words.text
    leads = np.flatnonzero(text >= 0xE0)
    alone = leads[_stands_alone(text, leads)]
    if not len(alone):
        return words
    starts = np.union1d(words.starts, np.concatenate((alone, alone + 3)))
    owner = np.searchsorted(words.starts, starts, side="right") - 1
    inside = starts < words.ends[owner]
    starts, owner = starts[inside], owner[inside]
    ends = np.minimum(words.ends[owner], np.append(starts[1:], len(text)))
    hashes = words.hashes[owner]
    new = (ends - starts < words.ends[owner] - words.starts[owner]) | np.isin(starts, alone)
    lengths = ends[new] - starts[new]
    begins = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(begins, lengths)
    letters = text[np.repeat(starts[new], lengths) + place].astype(np.uint64)
    hashes[new] = mix(np.add.reduceat(mix(letters + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(1)), begins))
    return Words(text, starts, ends, hashes, np.diff(np.searchsorted(starts, words.text_starts)), words.text_starts)


def half_words(words: Words) -> np.ndarray:
    """How many half words lie before each word, and before the end."""
    return np.concatenate(([0], np.cumsum(2 - _stands_alone(words.text, words.starts).astype(np.int64))))


def sentence_starts(words: Words) -> np.ndarray:
    """For each word, whether it begins a sentence."""
    if not len(words.starts):
        return np.empty(0, bool)
    text, number = words.text, np.arange(len(words.starts))
    first, second = text[words.starts], text[np.minimum(words.starts + 1, len(text) - 1)]
    capital = (first >= ord("A")) & (first <= ord("Z")) | (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    last = words.ends[:-1] - 1
    wide = (text[np.maximum(last - 2, 0)].astype(np.int64) << 16) + (text[np.maximum(last - 1, 0)].astype(np.int64) << 8) + text[last]
    after_stop = np.concatenate(([True], _STOPS[text[last]] | np.isin(wide, _WIDE_STOPS)))
    lines = np.searchsorted(np.flatnonzero(text == ord("\n")), words.starts)
    new_line = np.diff(lines, prepend=-1) > 0
    text_begin = np.repeat(np.cumsum(words.counts) - words.counts, words.counts)
    # The start of a text is no mark: a passage may begin there and elsewhere follow other words.
    marked = np.maximum.accumulate(np.where(capital | (after_stop | new_line) & (number > text_begin), number, -1))
    before = half_words(words)[:-1]
    unmarked = (marked < text_begin) | (before - before[marked] > 2 * SPAN_WORDS)
    return capital | after_stop | new_line | (words.hashes % np.where(unmarked, 4, 16).astype(np.uint64) == 0)


def sentence_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first word of each sentence, then per run: hash, first sentence, last sentence)."""
    begins = np.flatnonzero(sentence_starts(words))
    if not len(begins):
        return begins, np.empty(0, np.uint64), begins, begins
    place = np.arange(len(words.starts)) - np.repeat(begins, np.diff(begins, append=len(words.starts)))
    sentences = np.add.reduceat(mix(words.hashes + place.astype(np.uint64)), begins)
    ends = np.append(begins[1:], len(words.starts))
    owner = np.searchsorted(np.cumsum(words.counts), begins, side="right")
    number = np.arange(len(begins))
    before = half_words(words)
    from_begin, to_end = before[begins], before[ends]
    last = np.maximum(np.searchsorted(to_end, from_begin + 2 * SPAN_WORDS), number + LEAST_SENTENCES - 1)
    first = np.minimum(np.searchsorted(from_begin, to_end - 2 * SPAN_WORDS, side="right") - 1, number - LEAST_SENTENCES + 1)
    runs = np.stack((np.concatenate((number, first)), np.concatenate((last, number))))
    runs = runs[:, (runs[0] >= 0) & (runs[1] < len(begins))]
    runs = runs[:, owner[runs[0]] == owner[runs[1]]]
    length = runs[1] - runs[0]
    packed = np.unique(runs[0] * _MOST_SENTENCES + length)
    first, length = np.divmod(packed, _MOST_SENTENCES)
    hashes = np.zeros(len(first), np.uint64)
    for k in range(int(length.max(initial=-1)) + 1):
        inside = length >= k
        hashes[inside] = mix(hashes[inside] + sentences[first[inside] + k])
    return begins, hashes, first, first + length


def _list_runs(batches):
    for batch in batches:
        for start, end in text_slices(batch["text"].to_numpy()):
            words = find_units(batch["text"].iloc[start:end])
            begins, hashes, first, _ = sentence_runs(words)
            owner = np.searchsorted(np.cumsum(words.counts), begins[first], side="right")
            yield pd.DataFrame({"run": hashes.view(np.int64), "doc_id": batch["doc_id"].to_numpy()[start:end][owner]})


def _without(text: np.ndarray, cuts: np.ndarray, removed: np.ndarray) -> str:
    """The text without the pieces marked in ``removed``; piece k lies between cuts k and k + 1."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], removed, [True]))))
    return b"".join(text[cuts[a]:cuts[b]].tobytes() for a, b in edges.reshape(-1, 2)).decode()


def _clean(texts: pd.Series, elsewhere: pd.Series) -> pd.DataFrame:
    """The texts without their repeated sentences, their numbers of sentences and of those removed."""
    words = find_units(texts)
    begins, hashes, first, last = sentence_runs(words)
    owner = np.searchsorted(np.cumsum(words.counts), begins, side="right")
    # Runs count as equal within a text only, so each text shifts its hashes by an amount of its own.
    shift = mix(np.arange(1, len(texts) + 1))
    keys = hashes + shift[owner[first]]
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    held = [np.asarray(runs, np.int64).view(np.uint64) + shift[i] for i, runs in enumerate(elsewhere) if runs is not None]
    if held:
        again |= np.isin(keys, np.concatenate(held))
    depth = np.bincount(first[again], minlength=len(begins) + 1) - np.bincount(last[again] + 1, minlength=len(begins) + 1)
    removed = np.cumsum(depth)[:-1] > 0
    n_sentences, n_removed = (np.bincount(some, minlength=len(texts)) for some in (owner, owner[removed]))
    ends, cleaned = np.cumsum(n_sentences), list(texts)
    for i in np.flatnonzero(n_removed):
        own = slice(ends[i] - n_sentences[i], ends[i])
        cuts = np.concatenate(([words.text_starts[i]], words.starts[begins[own][1:]], [words.text_starts[i + 1] - 1]))
        cleaned[i] = _without(words.text, cuts, removed[own])
    return pd.DataFrame({"text": cleaned, "n_sentences": n_sentences, "n_removed": n_removed})


@F.pandas_udf(T.StructType().add("text", "string").add("n_sentences", "long").add("n_removed", "long"))
def clean_text(texts: pd.Series, elsewhere: pd.Series) -> pd.DataFrame:
    """Texts without repeated passages, from them and the runs that earlier documents hold."""
    slices = [_clean(texts.iloc[start:end], elsewhere.iloc[start:end]) for start, end in text_slices(texts.to_numpy())]
    return pd.concat(slices, ignore_index=True) if slices else _clean(texts, elsewhere)


def runs_held_earlier(docs: DataFrame) -> DataFrame:
    """(doc_id, elsewhere): the runs of each document that one with a smaller id holds too.

    A run with more than a thousandth of all shared ones' places would keep one task busy
    with them, so its places are dealt over many; there are less than a thousand such runs.
    """
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = texts.mapInPandas(_list_runs, "run long, doc_id long")
    counted = runs.groupBy("run").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("latest"), F.count("*").alias("n"))
    shared = save_step(counted.filter("keeper < latest").select("run", "keeper", "n"))
    total = shared.agg(F.sum("n")).first()[0] or 0
    often = F.col("run").isin([row["run"] for row in shared.filter(F.col("n") * 1000 > total).select("run").collect()])
    deals = F.explode(F.when(often, F.sequence(F.lit(0), F.lit(DEALS - 1))).otherwise(F.array(F.lit(0))))
    dealt = runs.withColumn("deal", F.when(often, F.pmod(F.xxhash64("doc_id"), F.lit(DEALS)).cast("int")).otherwise(0))
    later = dealt.join(shared.select("run", "keeper", deals.alias("deal")), ["run", "deal"]).filter("doc_id > keeper")
    return later.groupBy("doc_id").agg(F.collect_set("run").alias("elsewhere"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the text without repeated passages, n_sentences, n_removed.

    A null text stays null. Rows with the same id count as one document and are not
    compared with each other; a row without an id only loses what it repeats itself.
    """
    cleaned = docs.select("doc_id", "text").join(runs_held_earlier(docs), "doc_id", "left").select("doc_id", clean_text("text", "elsewhere").alias("cleaned"))
    return cleaned.select("doc_id", "cleaned.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))
