"""Near words and their forms against a comparison of all pairs."""

import random
import re
from collections import Counter

from tagpulse.llm.spelling_variants import count_words, spelling_variants


def differ_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_by_hand(counts, commoner):
    near = {a: [b for b in counts if a != b and differ_by_one(a, b)] for a in counts}
    best = {a: min(found, key=lambda b: (-counts[b], b), default=None) for a, found in near.items()}
    form = {a: b if b and counts[b] >= commoner * counts[a] else None for a, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return {a: (form[a], root(a), counts[a], len(near[a]), counts[form[a]] if form[a] else None) for a in counts}


def test_variants_equal_all_pairs(spark):
    pick = random.Random(9)
    words = {"".join(pick.choices("abé", k=pick.randrange(1, 13))) for _ in range(350)}
    words |= {"aaaaaaaaaa", "aaaaaaaaaaa", "aaaaaaaaab", "aaaaaaaaaaab", "ÿ" * 60, "ÿ" * 61}
    for _ in range(250):
        word = list(pick.choice(sorted(words)))
        word[pick.randrange(len(word))] = pick.choice(("", "a", "ab", "zz"))
        words.add("".join(word))
    counts = {word: 10 ** pick.randrange(5) * pick.randrange(1, 4) for word in words - {""}}
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), 10).collect()
    assert {r["word"]: tuple(r)[1:] for r in got} == variants_by_hand(counts, 10) and len(got) == len(counts)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_texts(odd_docs, texts):
    want = Counter(w for t in texts.values() for w in re.findall("[a-zÀ-ÿ]+", t.encode().lower().decode()) if len(w) >= 5)
    assert {r["word"]: r["n"] for r in count_words(odd_docs, 5).collect()} == want
