"""Token counts and packing against the tokenizer libraries; URL rules, mixing and toxicity."""

import os
import zlib

import numpy as np

from tagpulse.llm.packing import SEQUENCE, pack_documents, plan_patterns
from tagpulse.llm.source_mixing import deal_turns, mix_sources
from tagpulse.llm.token_counts import PieceCounter
from tagpulse.llm.toxicity import learn_toxicity, score_toxicity
from tagpulse.llm.url_filters import judge_urls, spread_standing

from tests.llm.conftest import invented_text

FOLDER = os.environ["TOKENIZER_DIR"]


def test_chunked_counts_equal_whole_counts(texts):
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        counter = PieceCounter(file.read(), chunk_chars=100, overlap_chars=8)
    tricky = [*texts.values(), "a" * 3000, "   " * 500, "日本語のテキスト" * 90, "▁x " * 200, "<s> </s>\n\n\t" * 80, "===" * 400]
    assert counter.counts(tricky) == [len(counter.model.encode(t)) for t in tricky]


def test_packing_keeps_every_id(odd_docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer, sequences, pieces = Tokenizer.from_file(path), {}, {}
    for row in pack_documents(odd_docs, path).collect():
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        pieces.setdefault(row["doc_id"], []).append(row)
    for doc, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"), 0
        for row in sorted(pieces[doc], key=lambda r: r["start"]):
            assert (row["start"], row["doc_tokens"]) == (at, len(ids))
            at += row["length"]
            assert row["ids_crc32"] == zlib.crc32(ids[row["start"]:at].tobytes())
        assert at == len(ids)
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= SEQUENCE


def test_patterns_hold_the_demand_in_few_sequences():
    demand = {30: 500, 45: 300, 64: 7, 100: 250, 127: 1}
    plan = plan_patterns(demand, 128)
    assert all(sum(size * k for size, k in mix.items()) <= 128 for _, mix in plan)
    assert {size: sum(n * mix.get(size, 0) for n, mix in plan) for size in demand} == demand
    assert sum(n for n, _ in plan) <= 510
    assert plan_patterns({}, 128) == []


def test_sources_stay_within_a_block_of_their_weights(spark):
    weights = {"a": 0.2, "b": 0.3, "c": 0.5}
    docs = spark.range(1500).selectExpr("id doc_id", "case when id % 10 < 5 then 'a' when id % 10 < 8 then 'b' else 'c' end source", "repeat('x', 100) text")
    mixed = mix_sources(docs, weights, block_chars=100).orderBy("turn", "place").collect()
    assert len(mixed) == 1500
    got, left = dict.fromkeys(weights, 0), {"a": 750, "b": 450, "c": 300}
    for n, row in enumerate(mixed, 1):
        got[row["source"]] += 1
        if got == left or any(got[s] == left[s] for s in left):
            break
        assert all(abs(got[s] - w * n) < 1 for s, w in weights.items())


def test_turns_follow_uneven_weights_over_a_long_corpus():
    weights = [1 / 3, 0.0004, *[(1 - 1 / 3 - 0.0004) / 19] * 19]
    n = 60_000
    order = np.frombuffer(deal_turns(weights, [2 * n] * len(weights)), np.int32)[:n]
    for source, weight in enumerate(weights):
        off = np.cumsum(order == source) - weight * np.arange(1, n + 1)
        assert abs(off).max() < 1


def test_sources_that_run_out_leave_no_empty_turns():
    order = deal_turns([0.5, 0.3, 0.2, 0.0, 0.0], [10, 400, 400, 5, 5])
    assert np.bincount(order).tolist() == [10, 400, 400, 5, 5] and set(order[-10:]) == {3, 4}
    later = np.array(order[20:600])
    assert abs(np.cumsum(later == 1) - 0.6 * np.arange(1, len(later) + 1)).max() < 2


def test_blocks_grow_where_there_would_be_too_many(spark):
    docs = spark.range(1500).selectExpr("id doc_id", "concat('s', id % 3) source", "repeat('x', 100) text")
    mixed = mix_sources(docs, block_chars=100, most_turns=60).collect()
    assert len(mixed) == 1500 and 50 <= len({r["turn"] for r in mixed}) <= 63


def test_mix_holds_all_odd_documents(odd_docs, texts):
    assert sorted(r["doc_id"] for r in mix_sources(odd_docs).collect()) == sorted(texts)


def test_url_rules_and_trust(spark):
    pages = spark.createDataFrame([
        (1, "http://A.org/x", '<a href="http://b.net/">'), (2, "http://b.net/x?q", '<a href="//c.net/q">'), (3, "http://c.net#t", None),
        (4, "http://d.net/", "<a  class=x href='https://Bad.com/de/'>"), (5, "http://bad.com/de/x", ""), (6, None, None), (7, "http://example.org", ""),
        (8, "https://m.example.org/es/1", ""), (9, "no address", "")], "page_id long, url string, html string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages).collect()}
    assert got == {1: ("a.org", "/x", "org/", "allow"), 2: ("b.net", "/x", None, "allow"), 3: ("c.net", "", None, "allow"), 4: ("d.net", "/", None, "block"),
                   5: ("bad.com", "/de/x", "com/de/", "block"), 6: ("", "", None, "allow"), 7: ("example.org", "", None, "allow"),
                   8: ("m.example.org", "/es/1", "example.org/es/", "block"), 9: ("", "", None, "allow")}


def test_trust_reaches_hosts_many_links_away(spark):
    links = spark.range(33).selectExpr("concat('h', id) source", "concat('h', id + 1) target", "1L n")
    seeds = spark.createDataFrame([("h0", 1.0, 0.0), ("elsewhere", 0.0, 1.0)], "host string, trust double, distrust double")
    assert {"h30", "h31"} <= {r["host"] for r in spread_standing(seeds, links).collect()}


def test_toxicity_on_held_out_documents(spark):
    # The insult is made up for the test.
    rows = [(i, invented_text(i, 40) + (" You grumblefink." if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*((i, text) for i, text, _ in rows), (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, toxic) for i, _, toxic in rows), (401, None)], "doc_id long, toxic int")
    scored = {r["doc_id"]: r for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    assert len(scored) == 402 and 0 <= scored[400]["score"] < 0.5
    held_out = [(scored[i]["predicted"], toxic) for i, _, toxic in rows if scored[i]["held_out"]]
    assert sum(p == t for p, t in held_out) / len(held_out) > 0.97
