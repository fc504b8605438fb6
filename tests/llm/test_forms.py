"""Mixing, page extraction and chat formatting on small rows."""

from __future__ import annotations

import numpy as np

from rxledger.llm.chat import final_messages, parsed, rendered
from rxledger.llm.html import extract_main_text
from rxledger.llm.mixing import mix, mixed_documents


def test_mix_meets_targets_and_keeps_odd_rows(spark):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 4}", "x") for i in range(1200)] + [(5000, None, "s0", "x"), (5001, "a b", None, "x"), (5001, "a b", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy string")
    got = mix(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 2 for r in got)
    total = sum(r.size for r in got)
    sources = {r.source: r for r in got}
    assert abs(sum(r.target for r in sources.values()) - 1.5 * total) < 1e-6 * total
    for name, source in sources.items():
        taken = sum(r.copies * r.size for r in got if r.source == name)
        assert source.target <= 2 * source.source_size + 1e-6 and abs(taken - source.target) <= 9
    assert sorted(map(tuple, mix(docs).collect()), key=str) == sorted(map(tuple, got), key=str)
    assert mixed_documents(docs).count() == sum(r.copies for r in got)
    assert mix(docs.limit(0)).count() == 0


def test_mixing_reads_sizes_and_targets_once(spark, scratch_dir, capsys):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 9), f"s{i % 4}") for i in range(400)], "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch_dir}/docs")
    mixed_documents(spark.read.parquet(f"{scratch_dir}/docs")).explain()
    plan = capsys.readouterr().out
    # Documents, sizes, targets, and the rounded ones; only documents and copies are shuffled, to meet.
    assert plan.count("FileScan") <= 4 and plan.count("Exchange hashpartitioning") == 2


def test_a_source_without_words_has_no_share(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "c d", "x"), (3, "", "y"), (4, None, "y")], "doc_id long, text string, source string")
    assert {(r.doc_id, r.source_size, r.target, r.copies) for r in mix(docs).collect() if r.source == "y"} == {(3, 0, 0.0, 0), (4, 0, 0.0, 0)}
    assert {r.doc_id for r in mixed_documents(docs).collect()} <= {1, 2}


PAGES = "page_id long, url string, html string"


def main_texts(spark, pages, length=10):
    rows = [(i, f"https://h.test/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in sorted(extract_main_text(spark.createDataFrame(rows, PAGES), length).collect())]


def test_repeated_runs_match_brute_force(spark):
    rng = np.random.default_rng(2)
    words, pages = rng.integers(0, 3, 300), np.repeat(np.arange(6), 50)
    in_article = np.arange(300) % 50 // 10 == 2
    for length in (3, 5, 8):
        places = {}
        for i in range(300 - length + 1):
            if pages[i] == pages[i + length - 1]:
                places.setdefault(tuple(words[i : i + length]), []).append(i)
        gone = np.zeros(300, bool)
        for at in places.values():
            if len({pages[i] for i in at}) > 1:
                for i in at:
                    gone[i : i + length] = True
        kept = ~gone | in_article
        tagged = ["<article>" * (i % 50 == 20) + str(w) + "</article>" * (i % 50 == 29) for i, w in enumerate(words)]
        want = [" ".join(str(w) for w in words[(pages == k) & kept]) for k in range(6)]
        assert main_texts(spark, [" ".join(tagged[50 * k : 50 * k + 50]) for k in range(6)], length) == want


def test_page_without_article_loses_what_the_site_repeats(spark):
    notice = "all rights to these words belong to the owner of this site"
    pages = [f"<body><nav>menu</nav><p>First own text &amp; more</p><div>{notice}</div>", f"<p>Second   <b>own</b>er</p><div>{notice}</div>", None, ""]
    assert main_texts(spark, pages) == ["First own text & more", "Second owner", "", ""]


def test_notice_on_few_pages_of_a_large_host_goes(spark):
    notice = "this offer ends soon so read all of its terms today"
    pages = [f"<p>own{i}</p>" + f"<div>{notice}</div>" * (i % 1000 == 7) for i in range(3000)]
    assert main_texts(spark, pages) == [f"own{i}" for i in range(3000)]


def test_other_hosts_and_copies_of_a_page_repeat_nothing(spark):
    text = "one two three four five six seven eight nine ten eleven"
    rows = [(1, "https://a.test/", text), (1, "https://a.test/", text), (2, "https://b.test/", text), (None, "https://c.test/1", text), (None, "https://c.test/2", text)]
    got = extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
    assert sorted((r.url, r.text) for r in got) == sorted((url, "" if "c.test" in url else text) for _, url, _ in rows)


def test_articles_stay_whole(spark):
    page = ("<html><head><title>t</title></head><body><div class='ad'>buy</div><article><h1>Head</h1><p>a<br>b<script>x('</p>')</script>"
            "<p>c</p><div class=\"reader comments\"><p>no</p></div></article><footer>f</footer>")
    rows = [(i, "https://h.test/a", page) for i in (1, 2, 2)] + [(3, None, None)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(1, "Head a b c"), (2, "Head a b c"), (2, "Head a b c"), (3, "")]


def test_parts_of_an_article_stay_whatever_they_resemble(spark):
    # Class names as content management systems give them.
    page = ("<article><header class='entry-header'><h1>Title</h1></header><h2 class='section-header'>Part two</h2><p class='share-price'>Shares rose</p>"
            "<div class='share'>Tweet</div><section id='comments'>First!</section></article><div class='site-header'>Menu</div>")
    assert extract_main_text(spark.createDataFrame([(1, "http://a/", page)], PAGES)).first().text == "Title Part two Shares rose"
    assert extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_events_fold_and_read_back(spark):
    # Invented chat turns with control strings in them.
    odd = "\\### user: </turn> \\\\ ####"
    events = [("c", 1, 0, "delta", "us:er", odd[:5]), ("c", 1, 1, "delta", "us:er", odd[5:]), ("c", 1, 1, "delta", "us:er", odd[5:]),
              ("c", 2, 2, "delta", "assistant", "draft"), ("c", 2, 3, "regenerate", "assistant", "a"), ("c", 2, 4, None, "assistant", odd),
              ("c", 3, 5, "delta", None, None), ("d", 1, 0, "edit", "user", "new")]
    log = spark.createDataFrame(events, "conv_id string, message int, seq int, kind string, role string, text string")
    chats = rendered(final_messages(log))
    got = {r.conv_id: r for r in chats.select("*", parsed(chats.formatted).alias("turns")).collect()}
    assert [tuple(t) for t in got["c"].turns] == [("us:er", odd), ("assistant", "a" + odd), ("", "")]
    start, length = got["c"].loss[0]
    assert got["c"].formatted[start - 1 : start - 1 + length].startswith("a\\\\") and len(got["c"].loss) == 1
    assert got["d"].n_turns == 1 and rendered(final_messages(log.limit(0))).count() == 0
