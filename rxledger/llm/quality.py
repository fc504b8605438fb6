"""Text quality from averaged subword embeddings.

Words and runs of characters are hashed to rows of an embedding table. The rows
of a text are averaged, and a softmax layer on the average tells good texts from
bad ones. Both are trained together by stochastic gradient descent in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxledger.llm import text as T

BUCKET_BITS = 18
REPEATED = 0  # the row of any word that repeats the one before it


def features(column: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Table rows of each text's words, repeated words and runs of three and four bytes, with row offsets.

    Bytes keep their case here. Every kind comes as one array and its offsets.
    """
    raw, offsets = T.buffers(column)
    shift = np.uint64(64 - BUCKET_BITS)
    words, at, _, _ = T.spans(column)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[at[:-1][at[:-1] < len(words)]] = False
    found, edges = [np.where(again, REPEATED, (words >> shift).astype(np.int64))], [at]
    wide = np.append(raw, np.zeros(4, np.uint8)).astype(np.uint32)
    run = wide[:-4] | wide[1:-3] << 8 | wide[2:-2] << 16
    for run in (run, run | wide[3:-1] << 24):
        found.append(((run * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64))
        edges.append(offsets)
    return found, edges


def fit_quality(sample: pa.Table, size: int = 8, epochs: int = 8, rate: float = 2.0, seed: int = 5) -> np.ndarray:
    """Train on documents with ``label`` 1 (good) or 0 and return one weight per table row.

    The score depends on the embeddings only through their product with the
    difference of the two output vectors, so that product is all that scoring needs.
    The last entry is the bias.
    """
    rng = np.random.default_rng(seed)
    texts = []
    for part in sample.to_batches(max_chunksize=256):
        found, edges = features(part.column("text"))
        for i in range(part.num_rows):
            rows, counts = np.unique(np.concatenate([f[e[i] : e[i + 1]] for f, e in zip(found, edges)]), return_counts=True)
            texts.append((rows.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)))
    labels = sample.column("label").to_numpy(zero_copy_only=False).astype(int)
    table = rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
    output, bias = rng.normal(0, 0.5, (2, size)).astype(np.float32), np.zeros(2, np.float32)
    steps, step = max(1, epochs * len(texts)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            rows, share = texts[i]
            now, step = rate * (1 - step / steps), step + 1
            mean = share @ table[rows]
            logits = output @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = error @ output
            output -= now * 0.1 * np.outer(error, mean)
            bias -= now * 0.01 * error
            table[rows] -= (now * 20 * share)[:, None] * back
    return np.append(table @ (output[1] - output[0]), bias[1] - bias[0]).astype(np.float64)


def _scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    found, edges = features(column)
    total, count = np.zeros(len(column)), np.zeros(len(column))
    for rows, edge in zip(found, edges):
        sums = np.append(0.0, np.cumsum(weights[rows]))
        total += sums[edge[1:]] - sums[edge[:-1]]
        count += np.diff(edge)
    return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + weights[-1])))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Quality from 0 to 1 of every text.

    Null and empty texts get the score of the bias alone. Repeated rows are scored
    each. Only doc_id and text are read. Returns doc_id and score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in T.pieces(b, limit=2 << 20)):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(_scores(part.column("text"), weights))], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, score double")
