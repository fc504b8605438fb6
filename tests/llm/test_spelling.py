"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rxledger.llm.spelling import spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def brute_force(counts: dict[str, int], factor: int) -> set:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {w: min(v, key=lambda x: (-counts[x], x)) if v else None for w, v in near.items()}
    forms = {w: f if f and counts[f] >= factor * counts[w] else None for w, f in forms.items()}

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), counts[w], len(near[w]), counts.get(forms[w])) for w in counts}


@pytest.mark.parametrize("partition_words", [20_000, 3])
def test_variants_match_all_pairs(spark, partition_words):
    rng = random.Random(6)
    words = {"a", "b", "ab", "aa", "aaa", "aaaa", "été", "étes", "long" * 40, "long" * 40 + "g", "lung" + "long" * 39, "long" * 20 + "o" + "long" * 20}
    words |= {"".join(rng.choices("abc", k=rng.randrange(2, 9))) for _ in range(250)}
    counts = {w: rng.choice((1, 2, 5, 12, 60, 400, 9000)) for w in words}
    rows = [(w, n, "x") for w, n in counts.items()] + [(None, 7, "x"), ("", 7, "x"), ("null", None, "x")]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n long, form string"), 5, partition_words).collect()
    assert len(found) == len(counts)
    assert {tuple(r) for r in found} == brute_force(counts, 5)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Letter letter, LETTERÀ!", None, "", "letters short letter " * 3000, "x" * 9000, "letter1letter"]
    docs = spark.createDataFrame([(t, 1, t) for t in texts], "text string, n int, word string")
    want = Counter({"letter": 2 + 3000 + 2, "letterÀ": 1, "letters": 3000, "x" * 9000: 1})
    assert {r.word: r.n for r in word_counts(docs, least_count=1).collect()} == want
    assert {r.word for r in word_counts(docs).collect()} == {"letter", "letters"}


def test_no_words_give_no_rows(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(none).count() == 0
    assert word_counts(spark.createDataFrame([], "text string")).count() == 0
