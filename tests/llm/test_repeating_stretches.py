"""Runs of repeated words against a search through all periods."""

import random

import numpy as np
import pytest

from tagpulse.llm.repeating_stretches import SquareCatcher, find_repeating_stretches, summarise_runs
from tagpulse.llm.words import mix


def all_runs(words, least):
    """Every run, by trying each period over the whole sequence."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def thue_morse(n):
    return [bin(i).count("1") % 2 for i in range(n)]


def sequences():
    pick = random.Random(5)
    yield from ([], [1], [1] * 11, [1] * 12, [1, 2] * 40, thue_morse(300), [0, 1, 2] * 3 + [0, 1])
    for _ in range(150):
        base = [pick.randrange(pick.choice((1, 2, 3, 50))) for _ in range(pick.randrange(1, 40))]
        yield pick.choices(range(50), k=pick.randrange(20)) + base * pick.randrange(1, 6) + base[:pick.randrange(len(base) + 1)] + pick.choices(range(3), k=pick.randrange(60))


@pytest.mark.parametrize("least", [2, 12])
def test_catcher_finds_all_runs(least):
    for words in sequences():
        catcher = SquareCatcher(least)
        catcher.append(mix(np.array(words, np.uint64) + np.uint64(1)))
        assert [tuple(map(int, run)) for run in catcher.runs()] == all_runs(words, least), words


def test_words_appended_in_parts_give_the_same_runs():
    pick = random.Random(6)
    for words in list(sequences())[:40]:
        hashes, catcher, at = mix(np.array(words, np.uint64) + np.uint64(1)), SquareCatcher(), 0
        while at < len(words):
            step = pick.choice((1, 1, 7, 30))
            catcher.append(hashes[at:at + step])
            at += step
            assert [tuple(map(int, run)) for run in catcher.runs()] == all_runs(words[:at], 12)


def test_runs_of_documents(spark, odd_docs, texts):
    extra = {100: "x " * 30, 101: "Stop now. " * 9 + "Stop", 102: "a b\tc\nd e f g\n" * 2, 103: "go Go " * 3 + " "}
    docs = odd_docs.select("doc_id", "text", "kept").union(spark.createDataFrame([(i, t, "") for i, t in extra.items()], "doc_id long, text string, kept string"))
    found = find_repeating_stretches(docs).cache()
    rows, short = {r["doc_id"]: r for r in found.collect()}, {r["doc_id"]: r for r in summarise_runs(found).collect()}
    assert len(rows) == len(texts) + len(extra)
    for doc, text in (texts | extra).items():
        words = text.encode().split()
        want = all_runs(words, 12)
        assert [tuple(run) for run in rows[doc]["runs"]] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert rows[doc]["collapsed"] == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        best = min(want, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        assert (short[doc]["n_runs"], short[doc]["start"], short[doc]["length"], short[doc]["period"]) == (len(want), *best)
    assert rows[100]["collapsed"] == "x" and find_repeating_stretches(docs.limit(0)).count() == 0
