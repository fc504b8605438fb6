"""Finding benchmark items inside training documents.

The items form an inverted index with BM25 weights, each scaled so that an item's
own text scores 1. Every passage of every document is a query: block-max WAND
walks the posting lists and returns all items above a threshold, skipping those
whose upper bounds can't reach it. What it finds is then verified: question and
answer must both be there, in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm import text as T

#: Items that one index holds; a larger benchmark is searched in several indexes.
INDEX_ITEMS = 2_000
BLOCK_ITEMS = 8
LAST_SENTENCE = re.compile(r"(?s)^(.*\w.*[.?!:\n])(.*\w.*)$")
SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


class Frequencies(NamedTuple):
    """What weights and passages depend on, over all items: their number, lengths in words, and how many have each term."""

    items: int
    mean_length: float
    longest: int
    terms: np.ndarray
    counts: np.ndarray


class ItemIndex:
    """Benchmark items as posting lists cut into blocks of a few neighbouring items.

    ``postings`` has, for each term and block, the items with their weights;
    ``block_tops`` has the largest weight of each term in each block. If there
    are more items than these, ``whole`` has the frequencies over all.
    """

    def __init__(self, ids: list[int], texts: list[str], whole: Frequencies | None = None, k1: float = 1.2, b: float = 0.75) -> None:
        words, offsets, _, _ = T.spans(pa.array(texts, pa.string()), T.IS_MARK)
        lengths, n = np.diff(offsets), len(ids)
        self.ids = ids
        self.terms, term = np.unique(words, return_inverse=True)
        pairs, tf = np.unique(term * n + np.repeat(np.arange(n), lengths), return_counts=True)
        term, item = np.divmod(pairs, n)
        whole = whole or Frequencies(n, lengths.mean(), int(lengths.max()), self.terms, np.bincount(term))
        self.longest = whole.longest
        df = whole.counts[np.searchsorted(whole.terms, self.terms)]
        idf = np.log1p((whole.items - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * lengths[item] / whole.mean_length))
        weight /= np.bincount(item, weight, n)[item]
        self.block_tops = np.zeros((len(self.terms), -(-n // BLOCK_ITEMS)), np.float32)
        np.maximum.at(self.block_tops, (term, item // BLOCK_ITEMS), weight)
        self.postings: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for t, i, w in zip(term.tolist(), item.tolist(), weight.tolist()):
            self.postings.setdefault((t, i // BLOCK_ITEMS), []).append((i, w))
        self.parts = [self._parts(t) for t in texts]

    @staticmethod
    def _parts(text: str) -> tuple[np.ndarray, np.ndarray]:
        """Shingles of the question and of the answer, which is the last sentence or line."""
        found = LAST_SENTENCE.match(text)
        hashes, at, _, _ = T.spans(pa.array(found.groups() if found else (text, text)), T.IS_MARK)
        return T.shingles(hashes[: at[1]], 3), T.shingles(hashes[at[1] :], 3)

    def above(self, query: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """All items that score ``threshold`` or more for distinct terms, by block-max WAND.

        Only blocks whose upper bounds add up to the threshold are alive. In those,
        posting lists are walked side by side: the pivot is the first item that the
        lists up to it could lift to the threshold, and lists behind it skip ahead.
        """
        found = []
        least = threshold - 1e-6
        for block in np.flatnonzero(self.block_tops[query].sum(axis=0) >= least).tolist():
            lists = [(self.postings[t, block], self.block_tops[t, block]) for t in query.tolist() if (t, block) in self.postings]
            cursors = [[0, items, top] for items, top in lists]
            while cursors:
                cursors.sort(key=lambda c: c[1][c[0]][0])
                bound, pivot = 0.0, None
                for at, items, top in cursors:
                    bound += top
                    if bound >= least:
                        pivot = items[at][0]
                        break
                if pivot is None:
                    break
                if cursors[0][1][cursors[0][0]][0] == pivot:
                    score = sum(items[at][1] for at, items, _ in cursors if items[at][0] == pivot)
                    if score >= least:
                        found.append((pivot, score))
                    pivot += 1
                for c in cursors:
                    while c[0] < len(c[1]) and c[1][c[0]][0] < pivot:
                        c[0] += 1
                cursors = [c for c in cursors if c[0] < len(c[1])]
        return found


def _passages(column: pa.Array, index: ItemIndex, threshold: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Passages that might hold an item: row, word hashes and distinct index terms.

    Passages are twice as long as the longest item and start every such length,
    so an item lies whole in one of them. Those without a live block are left out;
    the bound used here counts a term once in each half.
    """
    words, offsets, _, _ = T.spans(column, T.IS_MARK)
    maybe = np.zeros(1 << 18, bool)
    maybe[index.terms & np.uint64(0x3FFFF)] = True
    at = np.flatnonzero(maybe[words & np.uint64(0x3FFFF)])
    term = np.minimum(np.searchsorted(index.terms, words[at]), len(index.terms) - 1)
    known = index.terms[term] == words[at]
    at, term = at[known], term[known]
    if not len(at):
        return
    row = np.searchsorted(offsets, at, side="right") - 1
    halves = np.append(0, np.cumsum(np.diff(offsets) // index.longest + 1))
    half = halves[row] + (at - offsets[row]) // index.longest
    half_of, term_of = np.divmod(np.unique(half * len(index.terms) + term), len(index.terms))
    bounds = np.zeros((halves[-1] + 1, index.block_tops.shape[1]), np.float32)
    heads = np.flatnonzero(np.diff(half_of, prepend=-1))
    bounds[half_of[heads]] = np.add.reduceat(index.block_tops[term_of], heads, axis=0)
    for k in np.flatnonzero((bounds[:-1] + bounds[1:]).max(axis=1) >= threshold - 1e-4):
        i = int(np.searchsorted(halves, k, side="right")) - 1
        begin = offsets[i] + (k - halves[i]) * index.longest
        end = min(begin + 2 * index.longest, offsets[i + 1])
        here = term[np.searchsorted(at, begin) : np.searchsorted(at, end)]
        if len(here):
            yield i, words[begin:end], np.unique(here)


def _leaks(column: pa.Array, index: ItemIndex, threshold: float, overlap: float) -> dict[tuple[int, int], tuple[float, float, float]]:
    """Verified items of each text: (row, item) to score, question overlap and answer overlap."""
    found: dict[tuple[int, int], tuple[float, float, float]] = {}
    for row, words, terms in _passages(column, index, threshold):
        for item, score in index.above(terms, threshold):
            parts = index.parts[item]
            there = np.concatenate([_runs(words, n) for n in (1, 2, 3)])  # parts of one or two words are one run
            question, answer = (float(np.isin(p, there).mean()) if len(p) else 1.0 for p in parts)
            if min(question, answer) >= overlap:
                found[row, item] = max(found.get((row, item), (0.0, 0.0, 0.0)), (score, question, answer))
    return found


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    return T.shingles(words, size) if len(words) >= size else words[:0]


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The length in words and the distinct terms of each item."""
    for part in (p for b in batches for p in T.pieces(b)):
        words, offsets, _, _ = T.spans(part.column("text"), T.IS_MARK)
        terms = [np.unique(words[i:j]).view(np.int64) for i, j in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(np.diff(offsets), pa.int64()), pa.array(terms, pa.list_(pa.int64()))], ["length", "terms"])


def item_frequencies(items: DataFrame) -> Frequencies:
    """Frequencies over all items, so that a score doesn't depend on how they are split into indexes."""
    found = items.select("text").mapInArrow(_item_terms, "length long, terms array<long>")
    n, words, longest = found.agg(F.count("*"), F.sum("length"), F.max("length")).first()
    counts = found.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    terms = counts.column("term").to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return Frequencies(n, (words or 0) / max(n, 1), longest or 0, terms[order], counts.column("count").to_numpy()[order])


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of all benchmark items with a word in them, each of about INDEX_ITEMS items."""
    items = benchmark.where(F.col("text").rlike(r"\w")).select(F.col("item_id").cast("long").alias("item_id"), "text")
    whole = item_frequencies(items)
    shards = -(-whole.items // INDEX_ITEMS)
    for shard in range(shards):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == shard).toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
        if part.num_rows:
            yield ItemIndex(part.column("item_id").to_pylist(), part.column("text").to_pylist(), whole)


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.7) -> DataFrame:
    """Every benchmark item found in every document (rows of doc_id and item_id).

    Words are compared without case (A-Z) and punctuation. Null and empty texts
    hold nothing; an item with no word is never found. Repeated rows are searched
    each. Returns doc_id, item_id, score (share of the item's weight), and the
    shares of question and answer found.
    """
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    found = docs.sparkSession.createDataFrame([], SCHEMA)

    def search(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (p for b in batches for p in T.pieces(b, limit=1 << 20)):
                leaks = _leaks(part.column("text"), index, threshold, overlap)
                ids = part.column("doc_id").to_pylist()
                out = [(ids[row], index.ids[item], *values) for (row, item), values in leaks.items()]
                yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in out], schema)

        names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
        schema = pa.schema([(n, pa.int64() if n.endswith("_id") else pa.float64()) for n in names])
        return run

    for index in item_indexes(benchmark):
        found = found.unionByName(rows.mapInArrow(search(index), SCHEMA))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.7) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; all columns stay."""

    def clean(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (p for b in batches for p in T.pieces(b, limit=1 << 20)):
                keep = np.ones(part.num_rows, bool)
                keep[[row for row, _ in _leaks(part.column("text"), index, threshold, overlap)]] = False
                yield part.filter(pa.array(keep))

        return run

    for index in item_indexes(benchmark):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
