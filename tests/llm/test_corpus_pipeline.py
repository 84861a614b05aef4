"""Stages of the corpus pipeline over small made-up documents with missing and repeated ids."""

from collections import Counter

import corpus_pipeline

from tests.llm.conftest import invented_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(doc, text, "en", source, len(text or "")) for doc, text, source in rows], SCHEMA)


def test_one_row_of_each_group_of_copies_stays(spark):
    copied, clean, nameless, twice = (invented_text(seed, 60) for seed in range(50, 54))
    rows = [(1, copied), (2, copied), (2, clean), (None, copied), (None, nameless), (None, nameless), (3, twice), (3, twice), (4, None), (None, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, [(*row, "a") for row in rows]), "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(1, copied), (2, clean), (None, nameless), (3, twice), (4, None), (None, "")])


def test_mixing_returns_every_row_once(spark):
    rows = [(None, "no id", "a"), (None, "no id either", "b"), (1, "one", "a"), (1, "one again", "b"), (1, "one again", "b"), (2, None, None)]
    mixed = corpus_pipeline.order_by_mix(spark, documents(spark, rows), "").collect()
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in mixed) == Counter(rows)


def test_packed_sequences_follow_the_source_weights(spark):
    rows = [(i, invented_text(i, 400 + i % 7 * 90), "ab"[i % 2]) for i in range(240)]

    def share_of_a_in_first_third(weights):
        mixed = corpus_pipeline.order_by_mix(spark, documents(spark, rows), "", weights)
        pieces = corpus_pipeline.pack(spark, mixed, "").collect()
        assert len({r["doc_id"] for r in pieces}) == len(rows)
        third = (max(r["sequence_id"] for r in pieces) + 1) / 3
        early = [r for r in pieces if r["sequence_id"] < third]
        return sum(r["length"] for r in early if r["doc_id"] % 2 == 0) / sum(r["length"] for r in early)

    assert share_of_a_in_first_third({"a": 0.9, "b": 0.1}) > 0.7
    assert share_of_a_in_first_third({"a": 0.1, "b": 0.9}) < 0.3


def test_stages_take_tables_with_clashing_columns(spark):
    rows = [(1, invented_text(60, 60), "a"), (2, invented_text(60, 60), "b"), (3, invented_text(61, 60), "a"), (4, None, None)]
    names = ("row", "turn", "place", "run", "elsewhere", "component_id", "block", "size", "part", "key", "start", "length", "before", "kept")
    docs = documents(spark, rows).selectExpr("*", *(f"array('made up') AS {name}" for name in names))
    for stage, want in ((corpus_pipeline.drop_near_duplicates, [1, 3, 4]), (corpus_pipeline.drop_repeated_passages, [1, 2, 3, 4]),
                        (corpus_pipeline.order_by_mix, [1, 2, 3, 4]), (corpus_pipeline.pack, [1, 2, 3, 4])):
        got = stage(spark, docs, "").collect()
        assert sorted(r["doc_id"] for r in got) == want
