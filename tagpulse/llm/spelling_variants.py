"""Group spelling variants: rare words that are one letter away from a much commoner one.

Two words are near if they differ by exactly one inserted, deleted or replaced letter. To
find all near words without comparing them, every node of a trie of the words gets a
number, and so does every node of a trie of the reversed words. A place in a word is then
a pair of numbers: the node of the letters before it and the node of those after it.
Leaving out a letter gives a pair, and so does the gap between two letters. Words that
share a pair by leaving out a letter each have another letter there; a word that shares a
pair with the gap of another one has a letter more. Such a group has one word for each
letter of the alphabet at most, however common the letters around it are.

Letters are A-Z, a-z and those from U+00C0 to U+00FF; A-Z count as a-z.
"""

import os
import re

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tagpulse.llm.words import save_step, text_slices

LEAST_LETTERS, LEAST_COUNT, COMMONER = 7, 2, 10
#: Down to this depth a node's number is made of its letters, a byte each; deeper ones are counted.
HEAD = 7
_GAP, _SKIP, _LAST_SKIP = 0, 1, 2


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, n) for all words of so many letters."""
    letters = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def run(batches):
        for batch in batches:
            for first, end in text_slices(batch["text"].to_numpy(), 16 << 20):
                texts = (text.encode().lower().decode() for text in batch["text"].iloc[first:end] if isinstance(text, str))
                found = pd.Series([word for text in texts for word in letters.findall(text)], dtype=object).value_counts(sort=False)
                yield pd.DataFrame({"word": found.index, "n": found.to_numpy()})

    return docs.select("text").mapInPandas(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Trie:
    """Numbers the nodes below the head for words that come in order."""

    def __init__(self):
        self.first = 1 << 62 | TaskContext.get().partitionId() << 40
        self.letters, self.nodes = b"", []

    def below_head(self, letters: bytes) -> list[int]:
        known = max(0, len(os.path.commonprefix((self.letters, letters))) - HEAD)
        new = max(0, len(letters) - HEAD) - known
        self.letters, self.nodes = letters, self.nodes[:known] + list(range(self.first, self.first + new))
        self.first += new
        return self.nodes


def _in_head(letters: bytes) -> list[int]:
    return [int.from_bytes(letters[:depth]) for depth in range(min(len(letters), HEAD) + 1)]


def _number_words(batches):
    """Number the words in their order, and the forward nodes below the head."""
    trie, number = _Trie(), TaskContext.get().partitionId() << 40
    for batch in batches:
        nodes = [list(trie.below_head(word.encode("latin-1"))) for word in batch["word"]]
        yield pd.DataFrame({"id": np.arange(number, number + len(batch)), "word": batch["word"], "n": batch["n"], "nodes": nodes})
        number += len(batch)


def _list_places(batches):
    """The pairs of nodes around every letter and every gap of each word."""
    trie = _Trie()
    for batch in batches:
        before, after, kinds, counts = [], [], [], []
        for word, nodes in zip(batch["word"], batch["nodes"]):
            letters = word.encode("latin-1")
            size, backward = len(letters), letters[::-1]
            forward = _in_head(letters) + nodes.tolist()
            behind = (_in_head(backward) + trie.below_head(backward))[::-1]
            before += forward + forward[:-1]
            after += behind + behind[1:]
            # Leaving out any of several equal letters gives the same word; the last one stands for them.
            kinds += [_GAP] * (size + 1) + [_SKIP if a == b else _LAST_SKIP for a, b in zip(letters, letters[1:])] + [_LAST_SKIP]
            counts.append(2 * size + 1)
        yield pd.DataFrame({"before": before, "after": after, "kind": kinds, "id": np.repeat(batch["id"].to_numpy(), counts), "n": np.repeat(batch["n"].to_numpy(), counts)})


def _match_places(batches):
    """For each word that shares a pair: how many near words that adds, and the commonest of them."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat((rest, batch))
        last = rows.iloc[-1]
        ends = ((rows["before"] == last["before"]) & (rows["after"] == last["after"])).to_numpy()
        rest = rows[ends]
        yield _near_words(rows[~ends])
    if rest is not None:
        yield _near_words(rest)


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    before, after, kind, word, n = (rows[name].to_numpy() for name in ("before", "after", "kind", "id", "n"))
    group = np.cumsum((np.diff(before, prepend=-1) != 0) | (np.diff(after, prepend=-1) != 0)) - 1
    shared = np.bincount(group)[group] > 1 if len(group) else np.empty(0, bool)
    group, kind, word, n = group[shared], kind[shared], word[shared], n[shared]
    order = np.lexsort((word, -n, group))
    group, kind, word, n = group[order], kind[order], word[order], n[order]
    of_kind = lambda least: np.bincount(group, kind >= least).astype(np.int64)[group] if len(group) else group
    skips, last_skips, members = of_kind(_SKIP), of_kind(_LAST_SKIP), of_kind(_GAP)
    n_near = np.where(kind == _GAP, last_skips, skips - 1 + (kind == _LAST_SKIP) * (members - skips))
    first = np.searchsorted(group, group)
    commonest = first + (first == np.arange(len(group)))
    return pd.DataFrame({"id": word, "n_near": n_near, "near_n": n[commonest], "near": word[commonest]})


def spelling_variants(words: DataFrame, commoner: int = COMMONER) -> DataFrame:
    """One row per word of ``words`` (word, n): word, form, root, n, n_near and form_n.

    ``n_near`` counts the near words. ``form`` is the commonest of them (of equally common
    ones the first in code-point order) if it is at least ``commoner`` times as common as the
    word, and null otherwise. ``root`` follows the forms to the last one; a word without a
    form is its own root. Each word must come once; no words give no rows.
    """
    head = lambda word: F.substring(word, 1, HEAD)
    ordered = save_step(words.select("word", "n").repartitionByRange(head(F.col("word"))).sortWithinPartitions("word")
                        .mapInPandas(_number_words, "id long, word string, n long, nodes array<long>"))
    backward = F.reverse("word")
    places = ordered.repartition(head(backward)).sortWithinPartitions(backward).mapInPandas(_list_places, "before long, after long, kind byte, id long, n long")
    found = places.repartition("before", "after").sortWithinPartitions("before", "after").mapInPandas(_match_places, "id long, n_near long, near_n long, near long")
    near = found.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max(F.struct("near_n", (-F.col("near")).alias("order"))).alias("near"))
    judged = save_step(ordered.select("id", "word", "n").join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("near.near_n") >= commoner * F.col("n"), -F.col("near.order")).alias("form")))
    names = lambda name: judged.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"))
    varied = judged.filter("form is not null").select("id", "form").join(last_forms(judged), "id").join(names("form"), "form").join(names("root"), "root")
    return judged.drop("form").join(varied, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(judged: DataFrame) -> DataFrame:
    """(id, root) for the words with a form. Each form is much commoner than the last, so a few steps reach the end."""
    steps = save_step(judged.filter("form is not null").select("id", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("id").alias("root"), F.col("root").alias("next"))
        jumped = save_step(steps.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = jumped.select("id", "root")
        if jumped.filter("moved").isEmpty():
            return steps


def text_spelling_variants(docs: DataFrame) -> DataFrame:
    """The variants among all words of the texts that occur more than once."""
    return spelling_variants(count_words(docs).filter(F.col("n") >= LEAST_COUNT))
