import random

import pytest

WORDS = ("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau "
         "upsilon phi chi psi omega river stone cloud forest window garden letter number music silver").split()


def invented_text(seed: int, n_words: int) -> str:
    """Made-up prose in sentences of four to twelve words."""
    pick, words = random.Random(seed), []
    while len(words) < n_words:
        sentence = pick.choices(WORDS, k=pick.randint(4, 12))
        words += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(words)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with copies, a near copy, nulls, empty and long texts, and a clashing column."""
    base = invented_text(1, 120)
    texts = [base, base, base.replace("river", "ocean", 1), None, "", " \n\t", "one", "two words", invented_text(2, 6000),
             "same line here\nsame line here\nother\n" * 5, "日本語 のテキスト é $$$ **", *(invented_text(s, 60) for s in range(10, 40))]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"src{i % 3}", len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string").cache()


@pytest.fixture(scope="session")
def texts(odd_docs):
    return {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
