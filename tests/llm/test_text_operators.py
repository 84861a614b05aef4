"""Text operators against brute-force versions over small made-up documents."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tagpulse.llm import near_duplicates
from tagpulse.llm.fingerprints import fingerprint_edits
from tagpulse.llm.language_model import CARRIED_WORDS, CLASSES, CODE_BITS, OWN_CLASS, CarriedWords, pair_log_ratios, score_texts
from tagpulse.llm.near_duplicates import near_duplicate_groups
from tagpulse.llm.quality_rules import judge_quality
from tagpulse.llm.repeated_passages import find_units, remove_repeated_passages, sentence_runs

from tests.llm.conftest import invented_text


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lower(text):
    return text.encode().lower().decode()


def test_quality_counts(odd_docs, texts):
    rows = {r["doc_id"]: r for r in judge_quality(odd_docs).collect()}
    assert len(rows) == len(texts)
    for doc, text in texts.items():
        words, row = split(text), rows[doc]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if often[window] > 1:
                covered.update(range(i, i + 5))
        lines = [line for line in text.split("\n") if split(line)]
        got = (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"])
        assert got == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_each_adaptive_rule_rejects_a_document_of_its_own(spark):
    # All texts are made up; each planted one breaks one rule.
    pick = random.Random(3)
    plain, phrase = invented_text(900, 56), "one quite ordinary little phrase"
    planted = {
        "symbol_share": plain.replace(" ", "# "),
        "capital_share": plain.upper(),
        "repeat_share": f"{phrase} {plain} {phrase}",
        "line_share": "\n".join(f"{' '.join(f'word{pick.randrange(100)}' for _ in range(4))}\nagain" for _ in range(20)),
        "word_length": " ".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(60)),
    }
    rows = [*enumerate(planted.values()), *((i, invented_text(i, 60)) for i in range(1000, 1300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' lang", "'a' source")
    got = {r["doc_id"]: (r["base_failed"], r["failed_rules"]) for r in judge_quality(docs).collect()}
    assert [got[i] for i in range(5)] == [(False, [rule]) for rule in planted]
    assert sum(bool(rules) for doc, (_, rules) in got.items() if doc >= 1000) < 10


def test_near_duplicate_groups_equal_all_pairs(odd_docs, texts):
    sets = {}
    for doc, text in texts.items():
        words = split(lower(text))
        sets[doc] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    root = {doc: doc for doc in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {doc: new if r == old else r for doc, r in root.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicate_groups(odd_docs, 2).collect()}
    assert got == {doc: (len(sets[doc]), root[doc], root[doc] == doc) for doc in texts}


def test_links_of_a_large_group_grow_with_its_classes():
    # Made-up sets: each lacks three of the same 100 elements, so all are near each other.
    pick = random.Random(4)
    classes = [{"rep": i, "root": i, "shingles": np.array(sorted(pick.sample(range(100), 97)))} for i in range(300)]
    far = {"rep": 300, "root": 300, "shingles": np.arange(50, 150)}
    batch = pd.DataFrame({"outside": [[*classes[1:], far]], "members": [[far, *classes]], "largest": [0]})
    links = pd.concat(near_duplicates._compare_blocks(0.8)([batch]))
    assert len(links) == 299
    assert set(links["a"]) | set(links["b"]) == set(range(300))


@pytest.mark.parametrize("block_shingles", [300, near_duplicates.BLOCK_SHINGLES])
def test_near_copies_around_the_threshold_equal_all_pairs(spark, monkeypatch, block_shingles):
    # Made-up texts: families of edited copies, about half of whose pairs are similar enough.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)
    pick, rows = random.Random(12), []
    for family in range(4):
        base = [f"w{pick.randrange(10 ** 6)}" for _ in range(60)]
        for _ in range(50):
            words = list(base)
            for place in pick.sample(range(60), 2 + family):
                words[place] = f"x{pick.randrange(10 ** 6)}"
            rows.append((len(rows), " ".join(words)))
    sets = [set(zip(t.split(), t.split()[1:])) for _, t in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(root))
    assert 4 < len(set(root)) < len(rows)


def test_rows_of_bands_are_shuffled_once(spark):
    # Made-up classes: 1 and 2 share bucket 7, 3 is alone in its buckets.
    classes = spark.createDataFrame([(1, 5, [7, 8]), (2, 6, [7, 9]), (3, 4, [10, 11])], "rep long, n_shingles long, bands array<long>").checkpoint()
    shared = near_duplicates._shared_buckets(classes)
    assert {(r["bucket"], r["rep"], r["n_shingles"]) for r in shared.collect()} == {(7, 1, 5), (7, 2, 6)}
    plan = shared._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"(?m)^[ :+-]*Exchange hashpartitioning\(bucket", plan)) == 1


def test_buckets_with_common_classes_are_compared_as_one(spark, monkeypatch):
    # Made-up classes: buckets 1 to 3 hang together, 4 stands alone, 5 and 6 are together more than a block.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 50)
    buckets = {1: [11, 12, 13], 2: [11, 12, 14], 3: [14, 15], 4: [21, 22], 5: [31, 32, 33, 34], 6: [31, 32, 33, 35]}
    rows = [(bucket, rep, 10 + rep // 31, rep, reps[-1], 0) for bucket, reps in buckets.items() for rep in reps]
    split = spark.createDataFrame(rows, "bucket long, rep long, n_shingles long, root long, largest long, shingles long")
    merged = near_duplicates._merge_buckets(split, spark.createDataFrame([], "a long, b long"))
    got = {}
    for r in merged.collect():
        got.setdefault((r["bucket"], r["shingles"]), []).append(r["rep"])
    assert sorted(map(sorted, got.values())) == [[11, 12, 13, 14, 15], [21, 22], buckets[5], buckets[6]]
    assert sorted(n for _, n in got) == [20, 44, 44, 50]


def test_near_duplicates_of_nothing(odd_docs):
    assert near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_repeated_passage_stays_once(spark):
    passage, others = invented_text(5, 60), [invented_text(s, 40) for s in (6, 7, 8)]
    rows = [(1, f"{others[0]} {passage} {others[1]}"), (2, f"half a sentence {passage} and the rest"), (3, others[2]), (4, None), (5, "")]
    got = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i]["text"] for i in (1, 3, 4, 5)] == [rows[0][1], others[2], None, ""]
    assert got[2]["text"] == "half a sentence and the rest"


def test_repeated_passages_equal_a_plain_search(spark):
    # Made-up prose; one passage is in most documents, others in two or twice in one.
    common, rare = invented_text(70, 50), [invented_text(s, 50) for s in range(71, 81)]
    rows = []
    for i in range(300):
        own = invented_text(1000 + i, 30)
        rows.append((i, f"{own} {common}" if i % 3 else f"{own} {rare[i % 10]} {rare[i % 10] if i % 2 else ''}"))
    rows += [(300, None), (301, ""), (302, " \n")]
    first_run, want = {}, {}
    for doc, text in rows:
        words = find_units([text])
        begins, hashes, first, last = sentence_runs(words)
        gone = set()
        for run, a, b in zip(hashes.tolist(), first.tolist(), last.tolist()):
            if first_run.setdefault(run, (doc, a)) != (doc, a):
                gone.update(range(a, b + 1))
        cuts = [0, *words.starts[begins[1:]].tolist(), len((text or "").encode())]
        kept = b"".join((text or "").encode()[cuts[k]:cuts[k + 1]] for k in range(len(cuts) - 1) if k not in gone).decode()
        want[doc] = (kept if text is not None else None, len(begins), len(gone))
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want
    assert sum(n for _, _, n in want.values()) > 800


def test_repeated_passages_without_sentence_marks(spark):
    # Made-up lower-case chat, and made-up strings of Chinese characters.
    pick = random.Random(8)
    chat = lambda n: " ".join(f"w{pick.randrange(10 ** 6)}" for _ in range(n))
    unspaced = lambda n: "".join(chr(pick.randrange(0x4E00, 0x9FA0)) for _ in range(n))
    rows, shared = [], {}
    for i in range(0, 200, 2):
        write, gap, n = (chat, " ", 60) if i < 100 else (unspaced, "", 120)
        passage = write(n)
        shared[i + 1] = len(passage)
        rows += [(i, gap.join((write(n), passage, write(n)))), (i + 1, gap.join((write(n), passage, write(n))))]
    texts = dict(rows)
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == texts[i] for i in range(0, 200, 2))
    for some in (range(1, 100, 2), range(101, 200, 2)):
        removed = [(len(texts[i]) - len(got[i])) / shared[i] for i in some]
        assert max(removed) <= 1.02 and sum(r > 0.5 for r in removed) >= 48


def test_fingerprints(odd_docs, texts):
    rows = {r["doc_id"]: r for r in fingerprint_edits(odd_docs).collect()}
    order = sorted(texts)
    for place, doc in enumerate(order):
        text, following = texts[doc], texts[order[(place + 1) % len(order)]]
        n = len(text) // 4
        edited = text[:len(text) - n] + following[:n]
        assert rows[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        if edited == text:
            assert rows[doc]["fingerprint"] == rows[doc]["edited_fingerprint"] and rows[doc]["near_edited"] == 1.0
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] and rows[0]["near_next"] == 1.0


def test_edits_follow_large_ids(spark):
    first = 2 ** 60 + 1
    made = {first + i: f"{i:04d} {invented_text(i, 8)}" for i in range(600)}
    rows = {r["doc_id"]: r["edited_sha256"] for r in fingerprint_edits(spark.createDataFrame(list(made.items()), "doc_id long, text string")).collect()}
    for doc, text in made.items():
        n, following = len(text) // 4, made.get(doc + 1, made[first])
        assert rows[doc] == hashlib.sha256((text[:len(text) - n] + following[:n]).encode()).hexdigest()


def test_fingerprints_tell_edits_from_other_texts(spark):
    pick = random.Random(4)
    topics = [[f"word{pick.randrange(3000)}" for _ in range(80)] for _ in range(100)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(topics)], "doc_id long, text string")
    rows = fingerprint_edits(docs).collect()
    assert sum(r["near_edited"] for r in rows) / 100 > 0.35 and sum(r["near_next"] for r in rows) / 100 < 0.1


def test_language_model_counts(odd_docs, texts):
    training = {doc: text for doc, text in texts.items() if doc % 3}
    seen = Counter(w for text in training.values() for w in [*split(lower(text)), None])
    total = sum(seen.values())
    rows = {r["doc_id"]: r for r in score_texts(odd_docs, F.col("doc_id") % 3 != 0).collect()}
    for doc, text in texts.items():
        tokens = [*split(lower(text)), None]
        assert (rows[doc]["n_tokens"], rows[doc]["n_known"], rows[doc]["train_tokens"]) == (len(tokens), sum(t in seen for t in tokens), total)
        assert math.isclose(rows[doc]["base_score"], sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens), rel_tol=1e-9)
    assert sum(r["score"] for r in rows.values()) > sum(r["base_score"] for r in rows.values())


def test_rare_context_words_matter(spark):
    # Made-up prose with rare names; two texts differ only in the order of two names.
    pick = random.Random(11)
    names = [f"Name{i}{end}" for i in range(60) for end in ("an", "o")]
    prose = [" ".join(w for word in invented_text(s, 80).split() for w in (word, *pick.choices(names, k=pick.randrange(2)))) for s in range(300, 380)]
    swapped = ["stone name1o name2an river", "stone name2an name1o river"]
    docs = spark.createDataFrame([*enumerate(prose), *enumerate(swapped, 1000)], "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("doc_id") < 1000).collect()}
    assert got[1000] != got[1001]
    assert all(math.isfinite(score) and score < 0 for score in got.values())


def test_pairs_leave_each_class_its_probability():
    pick = np.random.default_rng(2)
    words = pd.DataFrame({"word": pick.integers(-2 ** 62, 2 ** 62, 400), "n": np.arange(400, 0, -1), "ending": pick.integers(0, 32, 400)})
    carried, shared = CarriedWords(words), words.iloc[OWN_CLASS:]
    sizes = np.log10(np.bincount(OWN_CLASS + shared["ending"], shared["n"] + 1, CLASSES) + 1)
    place, _ = carried.find(shared["word"].to_numpy(np.int64).view(np.uint64))
    context = np.uint64(77 << CODE_BITS)
    seen = context | pick.choice(place, 500).astype(np.uint64)
    unseen_word = context | np.arange(CARRIED_WORDS + OWN_CLASS, CARRIED_WORDS + CLASSES).astype(np.uint64)
    asked = np.concatenate((context | place.astype(np.uint64), unseen_word))
    ratios = pair_log_ratios(np.concatenate((seen, asked)), np.arange(500 + len(asked)) < 500, carried, sizes)[500:]
    classes = np.concatenate((carried.classes[place], np.arange(OWN_CLASS, CLASSES)))
    plain = np.concatenate((carried.counts[place] + 1, np.ones(CLASSES - OWN_CLASS))) / 10 ** sizes[classes]
    assert np.allclose(np.bincount(classes, plain * 10 ** ratios)[OWN_CLASS:], 1) and ratios.std() > 0.1
