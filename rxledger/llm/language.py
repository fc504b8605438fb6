"""The languages of a text as a mixture.

Character trigrams give each stretch of a text a likelihood in every learned
language. Expectation-maximisation finds the proportions that explain the text
best; a language stays in only if it improves the likelihood by more than a
penalty, so a few odd words don't count as a second language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.llm import text as T

BITS = 16
LETTER = re.compile(r"[^\W\d_]")
SCHEMA = "doc_id long, lang_pred string, score double, languages array<struct<lang:string,share:double>>"


@dataclass
class Languages:
    names: list[str]
    logs: np.ndarray  # log probability of each trigram row, per language


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all runs of three bytes with a letter, digits and marks read as one space; and their places."""
    raw, _ = T.buffers(column)
    plain = np.where(T.IS_MARK[raw] | ((raw >= 48) & (raw < 58)), np.uint8(32), T.FOLDED[raw])
    wide = np.append(plain, np.full(2, 32, np.uint8)).astype(np.uint32)
    run = wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16
    at = np.flatnonzero(plain != 32)
    return ((run[at] * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.int64), at


def fit_languages(docs: DataFrame, per_language: int = 400, usable: Column | None = None, smooth: float = 0.1) -> Languages:
    """Learn trigram frequencies from up to ``per_language`` texts of each value of ``lang``.

    The texts are chosen by a hash of doc_id; ``usable`` restricts them by it.
    """
    known = docs.where("lang is not null and text is not null and doc_id is not null")
    if usable is not None:
        known = known.where(usable)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("doc_id").distinct()
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    names = sorted(set(sample.column("lang").to_pylist()))
    counts = np.zeros((len(names), 1 << BITS))
    for i, name in enumerate(names):
        mask = pa.array([x == name for x in sample.column("lang").to_pylist()])
        rows, _ = trigrams(sample.column("text").filter(mask))
        counts[i] += np.bincount(rows, minlength=1 << BITS)
    counts += smooth
    return Languages(names, np.ascontiguousarray(np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)))


def _shares(column: pa.Array, model: Languages, stretch: int, rounds: int, penalty: float) -> np.ndarray:
    """Proportion of each learned language in each text; texts without letters get zeros."""
    n_langs = len(model.names)
    rows, at = trigrams(column)
    if not len(rows) or not n_langs:
        return np.zeros((len(column), n_langs))
    _, offsets = T.buffers(column)
    owner = np.searchsorted(offsets, at, side="right") - 1
    first = np.searchsorted(owner, np.arange(len(column)))
    unit = (np.arange(len(rows)) - first[owner]) // stretch
    cuts = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(unit, prepend=-1) != 0))
    text = owner[cuts]
    likely = np.add.reduceat(model.logs[rows], cuts, axis=0).astype(np.float64)
    likely = np.exp(np.maximum(likely - likely.max(axis=1, keepdims=True), -60.0))
    units = np.bincount(text, minlength=len(column))

    def summed(x: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(text, x[:, k], len(column)) for k in range(x.shape[1])], axis=1)

    def fit(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = allowed / np.maximum(allowed.sum(axis=1, keepdims=True), 1)
        for _ in range(rounds):
            part = likely * share[text]
            part /= np.maximum(part.sum(axis=1, keepdims=True), 1e-300)
            share = summed(part) / np.maximum(units, 1)[:, None]
        fitted = np.log(np.maximum((likely * share[text]).sum(axis=1, keepdims=True), 1e-300))
        return share, summed(fitted)[:, 0]

    allowed = np.repeat((units > 0)[:, None], n_langs, axis=1).astype(float)
    share, value = fit(allowed)
    price = penalty * np.log(np.maximum(units, 2))
    for _ in range(n_langs - 1):  # leave out the smallest language while that costs less than the penalty
        weakest = np.where(allowed > 0, share, np.inf).argmin(axis=1)
        fewer = allowed.copy()
        fewer[np.arange(len(column)), weakest] = 0
        new_share, new_value = fit(fewer)
        better = (fewer.sum(axis=1) >= 1) & (value - new_value < price)
        if not better.any():
            break
        allowed[better], share[better], value[better] = fewer[better], new_share[better], new_value[better]
    return share


def identify_languages(docs: DataFrame, model: Languages, stretch: int = 24, rounds: int = 6, penalty: float = 1.0) -> DataFrame:
    """The languages of every text, the main one first.

    ``stretch`` trigrams at a time are taken to be in one language. Texts that are
    null or hold no letter are ``und`` with score 0. Ties go to the name that sorts
    first. Only doc_id and text are read.

    Returns doc_id, lang_pred, score (share of the main language) and languages.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
        for part in (p for b in batches for p in T.pieces(b, limit=2 << 20)):
            column = part.column("text")
            shares = _shares(column, model, stretch, rounds, penalty)
            main, score, found = [], [], []
            for text, share in zip(column, shares):
                known = share.sum() > 0 and LETTER.search(text.as_py() or "") is not None
                order = np.argsort(-share, kind="stable") if known else []
                mix = [{"lang": model.names[k], "share": min(1.0, float(share[k]))} for k in order if share[k] > 0]
                main.append(mix[0]["lang"] if mix else "und")
                score.append(mix[0]["share"] if mix else 0.0)
                found.append(mix)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(main, pa.string()), pa.array(score, pa.float64()), pa.array(found, kind)],
                                             ["doc_id", "lang_pred", "score", "languages"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)
