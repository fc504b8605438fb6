"""License notices against a search of all places, and notices with changed words."""

from __future__ import annotations

import random
import re

from rxledger.llm.licenses import NOTICES, PHRASES, license_templates, scan_licenses

DOCS = "doc_id long, text string, label string, places int"  # the last two names clash with columns the operator uses


def scanned(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    return {r.doc_id: r for r in scan_licenses(docs, license_templates(spark)).collect()}


def test_exact_names_match_a_search_of_all_places(spark):
    rng = random.Random(8)
    words = ["MIT", "license", "Apache", "cc", "by", "gnu", "general", "public", "Été", "x1"]
    texts = [None, "", " .,", "license", "cc by cc-by CC by", "mit-license_mit license", "GNU General\nPublic  License"]
    texts += [" ".join(rng.choices(words, k=rng.randrange(1, 80))) for _ in range(60)] + ["gnu general public license " * 2000]
    got = scanned(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.split()]
        at = [k for k, _ in places]
        assert (got[i].n_words, got[i].n_exact, got[i].first_word, got[i].last_word) == (len(own), len(at), min(at, default=None), max(at, default=None))
        assert got[i].exact_labels == sorted({label for _, label in places})
        assert set(got[i].exact_labels) <= set(got[i].labels) and got[i].score == bool(at)


def test_notices_are_found_with_small_changes_only(spark):
    notice, label = next((n, w) for n, w in NOTICES.items() if w == "bsd-notice")
    words = notice.split()
    texts = [f"before it {notice} after it", " ".join(words[:6] + ["really"] + words[6:]), " ".join(words[:9] + words[10:]),
             " ".join(words[:10]), " ".join(reversed(words)), " ".join(words[:10] + ["other"] * 30 + words[10:])]
    got = scanned(spark, texts)
    assert [label in got[i].labels for i in range(len(texts))] == [True, True, True, False, False, False]
    assert got[0].score == 1 and 0.8 <= got[1].score < 1 and got[3].score == 0


def test_repeated_rows_and_templates(spark):
    docs = spark.createDataFrame([(None, "mit license", "x", 1)] * 2, DOCS)
    templates = license_templates(spark)
    got = scan_licenses(docs, templates.union(templates)).collect()
    assert [(r.doc_id, r.n_exact) for r in got] == [(None, 1)] * 2
    assert scan_licenses(docs.limit(0), templates).count() == 0
