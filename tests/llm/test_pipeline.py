"""All stages of corpus preparation over small tables with repeated and null ids."""

from __future__ import annotations

import os
import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prepared(spark, folder, texts):
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], DOCS)
    tables = {"documents": docs, "labels": spark.createDataFrame([(i, 1, int("zonk" in (t or ""))) for i, t in texts if i is not None], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return corpus_pipeline.run(spark, folder)


rng = random.Random(9)
ITEM = " ".join(f"question{rng.randrange(10**6)}" for _ in range(30))


def test_texts_without_a_copy_survive_whatever_their_ids(spark, scratch_dir):
    # Made up: "zonk" is the only toxic word.
    own = [" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(60)]
    texts = [(i, t) for i, t in enumerate(own)]
    texts += [(100 + i, f"{t[:100]} zonk zonk zonk {t[::-1]}") for i, t in enumerate(own[:25])]
    texts += [(200, own[0] + " end"), (1, own[2] + " end"), (1, "unrelated words that stand nowhere else"), (None, own[3] + " end"), (None, "another unrelated text"),
              (201, " ".join(own[4].split()) + "  "), (202, f"before {ITEM} after"), (203, None), (204, "")]
    kept = {" ".join((r.text or "").split()) for r in prepared(spark, scratch_dir, texts).select("text").collect()}
    assert not any("zonk" in t or ITEM in t for t in kept)
    clean = {*own, "unrelated words that stand nowhere else", "another unrelated text"}
    assert all({t, t + " end"} & kept for t in clean) and not any({t, t + " end"} <= kept for t in clean)


def test_empty_documents_give_no_rows(spark, scratch_dir):
    assert prepared(spark, scratch_dir, []).count() == 0
