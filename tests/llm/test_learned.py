"""Classifiers, language mixtures, benchmark search: small invented texts and held-out accuracy."""

from __future__ import annotations

import os
from itertools import product

import numpy as np
import pyarrow as pa

from rxledger.llm import decontaminate, jobs
from rxledger.llm.decontaminate import ItemIndex, drop_leaks, find_leaks
from rxledger.llm.language import fit_languages, identify_languages
from rxledger.llm.toxicity import ToxicWords, best_segments, drop_toxic, fit_toxic_words, score_toxicity


def brute_segments(scores):
    """Maximal segments by definition: take the best (shortest) one, then go on at both sides."""
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, i, j = best
    return brute_segments(scores[:i]) + [(i, j - 1, best[0])] + [(a + j, b + j, s) for a, b, s in brute_segments(scores[j:])]


def test_segments_match_their_definition():
    for scores in product((-1.0, 1.5, 3.25), repeat=7):
        at = np.array([i for i, s in enumerate(scores) if s > 0], int)
        got = best_segments(at, np.array([scores[i] for i in at]), 1.0)
        assert sorted(s for *_, s in got) == sorted(s for *_, s in brute_segments(list(scores)))


def test_held_out_accuracy(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    for run, label in ((jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")):
        held = [r for r in run(spark, base).collect() if r.held_out and r.doc_id in labels]
        assert np.mean([r.predicted == labels[r.doc_id][label] for r in held]) > 0.97
    docs = {r.doc_id: r.lang for r in jobs.documents(spark, base).select("doc_id", "lang").collect()}
    held = [r for r in jobs.document_languages(spark, base).collect() if r.held_out]
    assert np.mean([r.lang_pred == docs[r.doc_id] for r in held]) > 0.98


def test_toxic_passages_of_odd_texts(spark):
    # Invented: "zonk" is the only toxic word.
    rng = np.random.default_rng(0)
    texts = [" ".join(f"word{k}" for k in rng.integers(0, 300, 20)) + (" zonk!" if i % 4 == 0 else "") for i in range(200)]
    model = fit_toxic_words(pa.table({"text": texts, "label": [int(i % 4 == 0) for i in range(200)]}))
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "word1 ZONK, zonk word2", 0.5), (4, "word1 word2", 0.5), (None, "zonk", 0.5)],
                                 "doc_id long, text string, score double")
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert got[3].score > 0.5 and got[3].passages[0].text == "ZONK, zonk" and max(got[i].score for i in (1, 2, 4)) == 0
    assert sorted(r.doc_id for r in drop_toxic(docs, model).collect()) == [1, 2, 4]
    nothing = ToxicWords(np.zeros(0, np.uint64), np.zeros(0), 1.0, 1.0, 5)
    assert score_toxicity(docs, nothing).where("score > 0").count() == 0


def test_few_toxic_labels_still_rank_texts(spark):
    # Invented: "zonk" is the only toxic word.
    texts = [f"one{i} two three four{i} five{i}" + " zonk" * (i < 2) for i in range(12)]
    model = fit_toxic_words(pa.table({"text": texts, "label": [int(i < 2) for i in range(12)]}))
    docs = spark.createDataFrame([(1, "six seven zonk"), (2, "six seven two")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert got[1] > got[2]
    assert len(fit_toxic_words(pa.table({"text": ["", " "], "label": [1, 0]})).keys) == 0


def test_mixed_languages_are_found(spark):
    # Invented languages with different letters.
    rows = [(i, "ab ba aab bba " * 9, "x") for i in range(0, 40, 2)] + [(i, "cd dc ccd ddc " * 9, "y") for i in range(1, 40, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, "ab aab bba " * 40 + "cd ccd ddc " * 20), (2, "123 ..."), (3, None), (4, "dc cd " * 9)], "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(odd, fit_languages(docs)).collect()}
    assert [m.lang for m in got[1].languages] == ["x", "y"] and 0.55 < got[1].score < 0.75
    assert [got[i].lang_pred for i in (2, 3, 4)] == ["und", "und", "y"]


def test_index_returns_all_items_above_the_threshold():
    rng = np.random.default_rng(3)
    texts = [" ".join(f"t{k}" for k in rng.integers(0, 60, rng.integers(3, 12))) for _ in range(120)]
    index = ItemIndex(list(range(120)), texts)
    for _ in range(200):
        query = np.unique(rng.integers(0, len(index.terms), 25))
        totals = {}
        for (term, _), items in index.postings.items():
            for item, weight in items if term in query else ():
                totals[item] = totals.get(item, 0.0) + weight
        assert {i for i, _ in index.above(query, 0.6)} == {i for i, s in totals.items() if s >= 0.6}


def test_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    rng = np.random.default_rng(3)
    items = [[f"w{k}" for k in rng.zipf(1.3, 10 + i) % 500] for i in range(40)]
    reworded = [(i, " ".join(w if rng.random() < 0.7 else "other" for w in item)) for i, item in enumerate(items)]
    docs = spark.createDataFrame(reworded, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")

    def scores():
        return {(r.doc_id, r.item_id): round(r.score, 6) for r in find_leaks(docs, bench, 0.6, 0.0).collect()}

    one = scores()
    monkeypatch.setattr(decontaminate, "INDEX_ITEMS", 10)
    assert len(one) > 10 and scores() == one


def test_leaks_in_long_and_odd_texts(spark):
    item = "What is the seventh word of this question? It is the word this, of course."
    filler = " ".join(f"f{i}" for i in range(5000))
    docs = spark.createDataFrame([(1, f"{filler} {item.upper()} {filler}"), (2, "What is the seventh word of this question?"), (3, None), (4, ""), (5, filler)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (10, None), (11, "..."), (12, "other thing entirely. Yes it is.")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()] == [(1, 9)]
    assert sorted(r.doc_id for r in drop_leaks(docs, bench).collect()) == [2, 3, 4, 5]
    assert find_leaks(docs, bench.limit(0)).count() == 0
