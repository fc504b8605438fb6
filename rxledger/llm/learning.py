"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.llm import text as T


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, usable: Column | None = None) -> pa.Table:
    """Up to ``rows`` labelled documents, chosen by a hash of ``doc_id`` (columns doc_id, text, label).

    ``rows`` bounds what the driver receives and what is broadcast. ``usable``
    restricts the labels by their ``doc_id``. Null labels and texts are skipped.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.join(F.broadcast(known), "doc_id").toArrow().sort_by("doc_id")


def without_near_copies(sample: pa.Table, sketches: int = 3) -> pa.Table:
    """A sample in which texts that share one of a few minimum shingle hashes are there once."""
    seen: set[tuple[int, int]] = set()
    keep = []
    for part in T.table_pieces(sample):
        hashes, offsets = T.words(part.column("text"))
        for begin, end in zip(offsets[:-1], offsets[1:]):
            runs = T.shingles(hashes[begin:end], 3)
            own = {(j, int(T.mix(runs * np.uint64(2 * j + 1)).min())) for j in range(sketches)} if len(runs) else {(-1, 0)}
            keep.append(seen.isdisjoint(own))
            seen |= own
    return sample.filter(pa.array(keep, pa.bool_()))
