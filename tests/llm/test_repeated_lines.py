"""The index of repeated lines against a plain search, and its filter against a set."""

import random

import numpy as np

from tagpulse.llm import repeated_lines
from tagpulse.llm.cuckoo_filter import add_keys, empty_filter, may_hold, remove_keys
from tagpulse.llm.repeated_lines import LineIndex

GAPS = " \t\n\x0b\x0c\r"


def cleaned_by_hand(indexed, texts):
    """{doc: (text, lines, dropped)} for ``texts``, by the lines that the documents of ``indexed`` hold."""
    key = lambda line: line.strip(GAPS).encode().lower().decode()
    holders = {}
    for doc, text in indexed.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(doc)
    result = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(holders.get(key(line), ())) < 2 or doc <= min(holders[key(line)])]
        result[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return result


def invented_pages(n, seed):
    """Made-up pages with common, rare and own lines, in different spellings."""
    pick = random.Random(seed)
    spell = lambda line: pick.choice((line, line.upper(), f"  {line}\t", f"{line}\r"))
    return {i: None if i % 17 == 5 else "\n".join(spell(pick.choice(("all rights reserved", f"shared line {pick.randrange(40)}", f"line of page {i}", "ÉCOLE du soir", "short", "")))
                                                  for _ in range(pick.randrange(9))) for i in range(n)}


def frame(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def rows(cleaned):
    return {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in cleaned.collect()}


def test_filter_forgets_only_what_is_removed():
    keys = np.random.default_rng(1).integers(-2 ** 62, 2 ** 62, 60_000)
    table = empty_filter(40_000)
    assert add_keys(table, keys[:20_000]) and add_keys(table, keys[20_000:40_000])
    assert may_hold(table, keys[:40_000]).all() and may_hold(table, keys[40_000:]).mean() < 0.001
    remove_keys(table, keys[:20_000])
    assert may_hold(table, keys[20_000:40_000]).all() and may_hold(table, keys[:20_000]).mean() < 0.001
    remove_keys(table, keys[20_000:40_000])
    assert not table.any() and not add_keys(empty_filter(10), keys[:1000])


def test_lines_of_odd_documents(spark, odd_docs, texts):
    assert rows(LineIndex.empty(spark).add(odd_docs).clean(odd_docs)) == cleaned_by_hand(texts, texts)
    nothing = odd_docs.limit(0)
    assert LineIndex.empty(spark).add(nothing).clean(nothing).count() == 0


def test_documents_come_and_go(spark, scratch, monkeypatch):
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", 8)
    pages = invented_pages(90, 2)
    first, later = ({doc: text for doc, text in pages.items() if (doc % 3 == 0) == early} for early in (True, False))
    index = LineIndex.empty(spark).add(frame(spark, first))
    assert rows(index.clean(frame(spark, pages))) == cleaned_by_hand(first, pages)
    index.add(frame(spark, later)).write(f"{scratch}/index")
    whole = LineIndex.read(spark, f"{scratch}/index")
    assert rows(whole.clean(frame(spark, pages))) == cleaned_by_hand(pages, pages)
    gone = set(range(0, 90, 3)) | {1, 2}
    left = {doc: text for doc, text in pages.items() if doc not in gone}
    fewer = whole.remove(spark.createDataFrame([(doc,) for doc in gone], "doc_id long"))
    assert rows(fewer.clean(frame(spark, pages))) == cleaned_by_hand(left, pages)
    anew = LineIndex.empty(spark).add(frame(spark, left))
    assert sorted(fewer.counts.collect()) == sorted(anew.counts.select(fewer.counts.columns).collect())
