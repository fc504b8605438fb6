"""Toxic passages as maximum-scoring segments of word log-odds.

A word scores by how much more often toxic documents use it than others do,
with a Dirichlet prior that keeps rare words near zero. Every other word costs a
little, so segments of positive total are passages dense in toxic words. How high
a segment would score by chance in a text of that length follows an extreme-value
law, which turns segment scores into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxledger.llm import text as T
from rxledger.llm.learning import without_near_copies

SCHEMA = "doc_id long, score double, passages array<struct<text:string,score:double>>"


@dataclass
class ToxicWords:
    """Scores of toxic words and word stems, and the rate at which chance scores fall off."""

    keys: np.ndarray
    scores: np.ndarray
    cost: float
    decay: float
    stem: int


def _terms(column: pa.Array, stem: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and of their first ``stem`` bytes (0 for shorter words), offsets and spans."""
    words, offsets, starts, ends = T.spans(column, T.IS_MARK)
    raw = np.append(T.FOLDED[T.buffers(column)[0]], np.zeros(stem, np.uint8))
    stems = np.full(len(words), stem, np.uint64)
    for i in range(stem):
        stems = stems * np.uint64(257) + raw[starts + i].astype(np.uint64)
    stems = np.where(ends - starts > stem, T.mix(stems), np.uint64(0))
    return words, stems, offsets, starts, ends


def _summed(keys: np.ndarray, bad: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their two counts."""
    keys, where = np.unique(keys, return_inverse=True)
    return keys, np.bincount(where, bad), np.bincount(where, good)


def _documents_per_term(part: pa.RecordBatch, stem: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words and stems of some documents, and how many toxic and other ones have each."""
    words, stems, offsets, _, _ = _terms(part.column("text"), stem)
    own = [np.unique(np.concatenate([words[a:b], stems[a:b]])) for a, b in zip(offsets[:-1], offsets[1:])]
    toxic = np.repeat(part.column("label").to_numpy(zero_copy_only=False) == 1, [len(o) for o in own])
    return _summed(np.concatenate(own), toxic, ~toxic)


def fit_toxic_words(sample: pa.Table, stem: int = 5, prior: float = 500.0, flat: float = 0.5, cost: float = 1.0) -> ToxicWords:
    """Learn word scores from documents with ``label`` 1 (toxic) or 0.

    Counts are of documents per word; near copies count once, or their every word
    would look toxic. The Dirichlet prior gives each word ``flat`` counts and its
    overall share of ``prior`` more. A word counts as toxic if it is far enough above
    zero: the more documents there are, the more standard errors it takes, as more words
    get far by chance. With so few labels that no word does, the clearest words count.
    """
    sample = without_near_copies(sample)
    toxic = np.asarray(sample.column("label").to_numpy(zero_copy_only=False) == 1)
    if not toxic.any():
        return ToxicWords(np.zeros(0, np.uint64), np.zeros(0), cost, 1.0, stem)
    counts = [_documents_per_term(part, stem) for part in T.table_pieces(sample)]
    keys, bad, good = _summed(*(np.concatenate(c) for c in zip(*counts)))
    share = flat + prior * (bad + good) / (bad + good).sum()
    odds = np.log((bad + share) / (bad.sum() + share.sum() - bad - share)) - np.log((good + share) / (good.sum() + share.sum() - good - share))
    z = odds / np.sqrt(1 / (bad + share) + 1 / (good + share))
    least = min(np.sqrt(np.log(len(toxic)) + 3), 0.9 * z.max(where=keys > 0, initial=0.0))
    found = (z > least) & (keys > 0)
    order = np.argsort(keys[found])
    model = ToxicWords(keys[found][order], np.minimum(odds[found][order], 8.0), cost, 1.0, stem)
    hits, n_words = [], 0
    for part in T.table_pieces(sample.filter(pa.array(~toxic))):
        points, _, _ = word_scores(part.column("text"), model)
        hits.append(points[points > 0])
        n_words += len(points)
    hits.append([model.scores.mean() if len(model.scores) else 1.0])
    model.decay = _decay(np.concatenate(hits), max(n_words, 2), cost)
    return model


def _decay(hits: np.ndarray, n: int, cost: float) -> float:
    """The positive rate at which exp(rate * word score) averages one over ``n`` clean words."""
    low, high = 1e-3, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = (np.exp(rate * hits).sum() + (n - len(hits)) * np.exp(-rate * cost)) / n
        low, high = (rate, high) if mean < 1 else (low, rate)
    return low


def word_scores(column: pa.Array, model: ToxicWords) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Score of each word (0: not toxic), word offsets of the rows, and byte spans of the words."""
    words, stems, offsets, starts, ends = _terms(column, model.stem)
    points = np.zeros(len(words))
    maybe = np.zeros(1 << 16, bool)
    maybe[model.keys & np.uint64(0xFFFF)] = True
    for hashes in (words, stems):
        at = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(model.keys, hashes[at]), max(len(model.keys) - 1, 0))
        if len(at):
            points[at] = np.maximum(points[at], np.where(model.keys[place] == hashes[at], model.scores[place], 0.0))
    return points, offsets, (starts, ends)


def best_segments(places: np.ndarray, points: np.ndarray, cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) in time linear in the hits.

    ``places`` are the words with positive ``points``; all words between cost ``cost``.
    A candidate is merged into an earlier one if the two together beat both.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    total, previous = 0.0, -1
    for place, gain in zip(places.tolist(), points.tolist()):
        total -= cost * (place - previous - 1)
        first, before, total, previous = place, total, total + gain, place
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k -= 1
            if k < 0 or found[k][3] >= total:
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
        found.append((first, place, before, total))
    return [(a, b, after - before) for a, b, before, after in found]


def _scored(column: pa.Array, model: ToxicWords, significance: float) -> tuple[np.ndarray, list[list[dict]]]:
    """For each text the chance that its best passage is no accident, and the significant passages."""
    points, offsets, (starts, ends) = word_scores(column, model)
    raw, _ = T.buffers(column)
    scores, passages = np.zeros(len(column)), [[] for _ in range(len(column))]
    hits = np.flatnonzero(points)
    bounds = np.searchsorted(hits, offsets)
    for row in np.flatnonzero(np.diff(bounds)):
        own, begin = hits[bounds[row] : bounds[row + 1]], offsets[row]
        n_words = offsets[row + 1] - begin
        for first, last, score in best_segments(own - begin, points[own], model.cost):
            by_chance = -np.expm1(-n_words * np.exp(-model.decay * score))
            scores[row] = max(scores[row], 1 - by_chance)
            if by_chance <= significance:
                piece = raw[starts[begin + first] : ends[begin + last]].tobytes().decode()
                passages[row].append({"text": piece, "score": score})
    return scores, passages


def score_toxicity(docs: DataFrame, model: ToxicWords, significance: float = 0.05) -> DataFrame:
    """Toxicity from 0 to 1 of every text, with its significant passages.

    Null and empty texts score 0. Repeated rows are scored each. Only doc_id and
    text are read. Returns doc_id, score and passages (text, score).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())]))
        for part in (p for b in batches for p in T.pieces(b)):
            scores, passages = _scored(part.column("text"), model, significance)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores), pa.array(passages, kind)], ["doc_id", "score", "passages"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)


def drop_toxic(docs: DataFrame, model: ToxicWords, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in T.pieces(b)):
            yield part.filter(pa.array(_scored(part.column("text"), model, 0.0)[0] < threshold))

    return docs.mapInArrow(run, docs.schema)
