"""Removing lines that many documents share."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.session import written

EDGES = b" \t\n\x0b\x0c\r"


def line_hashes(text: str | None, min_chars: int) -> tuple[list[str], list[bytes | None]]:
    """The lines of a text and the hash of each line's key (none for short keys).

    A key is the line without white space at its ends and with A-Z in lower case.
    """
    lines = (text or "").split("\n")
    keys = [line.encode().strip(EDGES).lower() for line in lines]
    return lines, [hashlib.md5(k).digest() if len(k) >= min_chars and len(k.decode()) >= min_chars else None for k in keys]


def _explode(min_chars: int):
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = {h for h in line_hashes(text.as_py(), min_chars)[1] if h}
                ids += [doc_id] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(ids, pa.int64())], ["line", "doc_id"])

    return explode


def _rebuild(min_chars: int):
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, dropped = [], [], []
            for text, common in zip(batch.column("text"), batch.column("common")):
                lines, keys = line_hashes(text.as_py(), min_chars)
                gone = set(common.as_py() or ())
                kept = [line for line, key in zip(lines, keys) if key not in gone] if gone else lines
                texts.append("\n".join(kept))
                totals.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
                ["doc_id", "text", "n_lines", "n_dropped"])

    return rebuild


def drop_common_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Texts without the lines found in ``min_docs`` documents or more.

    A common line stays in the document with the largest ``doc_id`` that holds
    it. Lines whose key is shorter than ``min_chars`` code points always stay.
    A null or empty text is one empty line. Rows that share a ``doc_id`` (null
    included) count as one document. Other columns are not read.

    Returns doc_id, text, n_lines and n_dropped, a row per row of ``docs``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = written(docs.mapInArrow(_explode(min_chars), "line binary, doc_id long").distinct(), "lines")
    common = lines.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("holder")).where(F.col("n") >= min_docs)
    gone = lines.join(common, "line").where(~F.col("doc_id").eqNullSafe(F.col("holder")))
    gone = gone.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("line").alias("common"))
    joined = docs.join(gone.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", "text", "common")
    return joined.mapInArrow(_rebuild(min_chars), "doc_id long, text string, n_lines long, n_dropped long")
