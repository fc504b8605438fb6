"""Exact copies, common lines and near copies against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from rxledger.llm.exact_dedup import drop_exact_copies, exact_copies, golomb_decode, golomb_encode
from rxledger.llm.line_dedup import drop_common_lines
from rxledger.llm.similarity_join import Bounds, drop_similar, similar_groups

SPACE = " \t\n\x0b\x0c\r"
DOCS = "doc_id long, text string, size string, kept int"  # the last two names clash with columns the operators use


def rows(texts):
    return [(i, t, "x", 7) for i, t in enumerate(texts)]


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(1)
    for n, top in ((0, 1), (1, 1), (1, 1 << 40), (500, 600), (5000, 1 << 40)):
        values = np.unique(rng.integers(0, top, n))
        assert np.array_equal(golomb_decode(golomb_encode(values)), values)


def test_exact_copies_match_brute_force(spark):
    texts = ["a b", "ab", "a  b ", None, "", " \t", "A b", "ab\u00a0", "long " * 5000, "long" * 5000, "solo"]
    docs = spark.createDataFrame(rows(texts) + [(1, "ab", "x", 7)], DOCS)  # one row is there twice
    groups = defaultdict(list)
    for i, t in [*enumerate(texts), (1, "ab")]:
        plain = (t or "").translate(str.maketrans("", "", SPACE))
        groups[plain].append((-len(t or ""), i))
    got = exact_copies(docs).collect()
    assert len(got) == len(texts) + 1
    for plain, members in groups.items():
        digest = hashlib.sha256(plain.encode()).hexdigest()
        own = [r for r in got if r.text_sha256 == digest]
        assert {(r.keep_id, r.group_size) for r in own} == {(min(members)[1], len(members))}
        assert [r.doc_id for r in own if r.kept] == [min(members)[1]]
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(min(m)[1] for m in groups.values())


def test_large_and_small_groups_of_copies(spark):
    texts = [f"pair {i // 2}" for i in range(200)] + ["many"] * 50 + [f"single {i}" for i in range(2000)]
    got = exact_copies(spark.createDataFrame(rows(texts), DOCS)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        assert (r.keep_id, r.group_size) == (texts.index(texts[r.doc_id]), texts.count(texts[r.doc_id]))


def test_common_lines_match_brute_force(spark):
    line = "This line stands in many texts"
    texts = [f"{line}\nown 1", f"  {line.upper()}\t\nshort\n{line}", f"{line}", None, "", "short", "short", "short", f"\n{line}\n"]
    got = {r.doc_id: r for r in drop_common_lines(spark.createDataFrame(rows(texts), DOCS)).collect()}
    assert got[0].text == "own 1" and got[1].text == "short" and got[2].text == "" and got[8].text == f"\n{line}\n"
    assert (got[1].n_lines, got[1].n_dropped, got[3].n_lines, got[3].text) == (3, 2, 1, "")
    assert [got[i].text for i in (5, 6, 7)] == ["short"] * 3  # too short to count


def brute_groups(texts, words, similarity):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= round(100 * similarity) * len(a | b)]
    root, before = list(range(len(texts))), None
    while root != before:
        before = list(root)
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return {(i, len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("words", "similarity"), [(3, 0.9), (5, 0.8), (1, 0.7)])
def test_similar_groups_match_all_pairs(spark, words, similarity):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "One", "one two", "ONE TWO"]
    for size in (12, 60, 150):
        base = rng.choices(vocabulary, k=size)
        for _ in range(45):  # a large group around the threshold, and a passage that all share
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + size // 15)):
                copy[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
            texts.append(" ".join(base[: size // 3] + rng.choices(vocabulary, k=size)))
    docs = spark.createDataFrame(rows(texts), DOCS)
    assert {tuple(r) for r in similar_groups(docs, words, similarity).collect()} == brute_groups(texts, words, similarity)


@pytest.mark.parametrize(("size", "similarity"), [(6, 0.8), (12, 0.9)])
def test_similar_short_texts_of_frequent_words_are_found(spark, size, similarity):
    rng = random.Random(5)
    texts = []
    for _ in range(600):
        text = rng.sample([f"w{i}" for i in range(8 * size)], size)
        texts += [" ".join(text), " ".join(text[1:])]
    docs = spark.createDataFrame(rows(texts), DOCS)
    assert {tuple(r) for r in similar_groups(docs, 1, similarity).collect()} == brute_groups(texts, 1, similarity)


@pytest.mark.parametrize("similarity", [0.7, 0.75, 0.8, 0.9, 0.95, 1])
def test_prefixes_share_more_neighbours_than_others_can_part(similarity):
    bounds = Bounds(similarity)
    for b in range(1, 150):
        for a in range(1, b + 1):
            common = next((c for c in range(a + 1) if bounds.similar(c, a, b)), None)
            if common is None or common == b:
                continue
            prefixes = bounds.prefix(a), bounds.prefix(b)
            both = common - max(a - prefixes[0], b - prefixes[1])
            assert both - 1 > sum(prefixes) - 2 * both
            assert both >= max(bounds.shared(a), bounds.shared(b))


def test_one_document_of_each_similar_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    texts = [(None, text), (1, text), (2, text + " end"), (2, "other words here"), (3, None), (3, None), (4, "other words here"), (None, "words of its own")]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in texts], DOCS)
    left = drop_similar(docs)
    assert left.columns == docs.columns
    want = [(1, text), (2, "other words here"), (3, None), (3, None), (None, "words of its own")]
    assert sorted(map(str, ((r.doc_id, r.text) for r in left.collect()))) == sorted(map(str, want))


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    for run in (exact_copies, drop_exact_copies, drop_common_lines, similar_groups, drop_similar):
        assert run(none).count() == 0
