"""Exact deduplication by exchanging compressed fingerprints before any text moves.

Each block of documents sorts the short fingerprints of its texts, Golomb-codes
the gaps and sends one small message to each owner of a fingerprint range. The
owner answers with a bitmap: which of these fingerprints another block holds too.
Only documents marked that way have their texts shuffled and compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.session import written

WHITESPACE = " \t\n\x0b\x0c\r"
BLOCK_ROWS = 1 << 16
# A group with more than one row in so many is large. There can't be more large groups than this.
LARGE_SHARE = 1000

BLOCKS = "block long, owner int, ids array<long>, points array<long>, digests array<binary>, prints binary"
MARKED = "doc_id long, n_points long, digest binary, suspect boolean"


def golomb_encode(values: np.ndarray) -> bytes:
    """Code sorted distinct non-negative integers by their gaps, Golomb parameter a power of two."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    shift = max(0, int(math.log2(max(1.0, float(gaps.mean()) * 0.69)))) if len(gaps) else 0
    quotients = gaps >> shift
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    rest = (gaps[:, None] >> np.arange(shift)) & 1
    head = np.array([len(gaps), shift, len(unary)], np.int64).tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8).ravel()).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` coded."""
    n, shift, length = (int(x) for x in np.frombuffer(code, np.int64, 3))
    middle = 24 + (length + 7) // 8
    unary = np.unpackbits(np.frombuffer(code[24:middle], np.uint8), count=length)
    quotients = np.diff(np.flatnonzero(unary), prepend=-1) - 1
    rest = np.unpackbits(np.frombuffer(code[middle:], np.uint8), count=n * shift).reshape(n, shift)
    return np.cumsum((quotients << shift) + rest.astype(np.int64) @ (1 << np.arange(shift, dtype=np.int64)))


def _prints(digests: list[bytes], bits: int) -> np.ndarray:
    heads = np.frombuffer(b"".join(d[:8] for d in digests), ">u8")
    return (heads >> np.uint64(64 - bits)).astype(np.int64)


def _send(bits: int, owners: int):
    """Documents in, one message row per block and owner out."""
    drop = WHITESPACE.encode()

    def rows(block: int, ids: list, points: list, digests: list[bytes]) -> pa.RecordBatch:
        prints = _prints(digests, bits)
        order = np.argsort(prints, kind="stable")
        owner = (prints[order] * owners) >> bits
        cuts = np.flatnonzero(np.diff(owner, prepend=-1, append=owners))
        out = []
        for begin, end in zip(cuts[:-1], cuts[1:]):
            mine = order[begin:end]
            out.append((block, int(owner[begin]), [ids[i] for i in mine], [points[i] for i in mine],
                        [digests[i] for i in mine], golomb_encode(np.unique(prints[mine]))))
        kinds = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.binary()]
        names = ["block", "owner", "ids", "points", "digests", "prints"]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        ids, points, digests = [], [], []
        for batch in batches:
            ids += batch.column("doc_id").to_pylist()
            points += batch.column("n_points").to_pylist()
            digests += [hashlib.sha256((t.as_py() or "").encode().translate(None, drop)).digest() for t in batch.column("text")]
            if len(ids) >= BLOCK_ROWS:
                yield rows(block, ids, points, digests)
                block, ids, points, digests = block + 1, [], [], []
        if ids:
            yield rows(block, ids, points, digests)

    return send


def _answer(messages: pa.Table) -> pa.Table:
    """For each message of one owner, a bitmap of the fingerprints that another block sent too."""
    lists = [golomb_decode(m.as_py()) for m in messages.column("prints")]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    shared = values[counts > 1]
    bitmaps = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in lists]
    return pa.table({"block": messages.column("block"), "owner": messages.column("owner"), "bitmap": pa.array(bitmaps, pa.binary())})


def _mark(bits: int):
    """Messages joined with their bitmaps in, one row per document out."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, where, counts = np.unique(_prints(row["digests"], bits), return_inverse=True, return_counts=True)
                elsewhere = np.unpackbits(np.frombuffer(row["bitmap"], np.uint8), count=len(counts)).astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(row["points"], pa.int64()), pa.array(row["digests"], pa.binary()),
                     pa.array((elsewhere | (counts > 1))[where])], ["doc_id", "n_points", "digest", "suspect"])

    return mark


def normalised(text) -> F.Column:
    """A text without its white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITESPACE, "")


def exact_copies(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are the same once white space is deleted.

    Of equal texts the one with the most code points, then the smallest
    ``doc_id``, is kept. Null texts count as empty; a null ``doc_id`` sorts
    first; rows that repeat a ``doc_id`` are separate rows, of which one stays.
    Only ``doc_id`` and ``text`` are read. An empty table gives no rows.

    Returns a row per row of ``docs``: doc_id, keep_id, group_size, kept,
    text_sha256, n_points.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_rows = docs.count()
    bits = min(62, 12 + max(1, n_rows).bit_length())
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sized = docs.withColumn("n_points", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
    blocks = written(sized.mapInArrow(_send(bits, owners), BLOCKS), "fingerprints")
    answers = blocks.select("block", "owner", "prints").groupBy("owner").applyInArrow(_answer, "block long, owner int, bitmap binary")
    marked = blocks.drop("prints").join(answers, ["block", "owner"]).mapInArrow(_mark(bits), MARKED)
    marked = written(marked.withColumn("row", F.monotonically_increasing_id()), "marked")

    suspects = marked.where("suspect").select(F.col("doc_id").alias("id")).distinct()
    texts = docs.join(suspects.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    texts = texts.select(normalised(F.col("text")).alias("plain")).distinct()
    same = texts.groupBy(F.unhex(F.sha2("plain", 256)).alias("digest")).count().where("count = 1").select("digest")

    order = F.struct(-F.col("n_points"), F.col("doc_id"), F.col("row"))
    groups = marked.where("suspect").groupBy("digest").agg(F.count("*").alias("size"), F.min(order).alias("best"))
    groups = written(groups.where("size > 1").join(same, "digest"), "copy-groups")
    # The members of large groups stay where they are: all of one group would meet in one task.
    large = F.broadcast(groups.where(F.col("size") * LARGE_SHARE > n_rows))
    others = marked.join(large.select("digest"), "digest", "left_anti")
    found = others.join(groups, "digest", "left").unionByName(marked.join(large, "digest"))
    alone = F.col("best").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("best.row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "n_points",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts; all columns stay as they are."""
    kept = exact_copies(docs).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"), F.col("n_points").alias("_points"))
    kept = written(kept, "kept")  # it is read twice below
    rows = docs.select(F.struct("*").alias("_row"))
    text = F.col("_row.text")
    rows = rows.withColumns({"_sha": F.sha2(normalised(text), 256), "_points": F.coalesce(F.length(text), F.lit(0)).cast("long"),
                             "_id": F.col("_row.doc_id").cast("long")})
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in ("_id", "_sha", "_points")]
    rows = rows.alias("r").join(kept.hint("shuffle_hash").alias("k"), same, "left_semi")
    repeated = docs.groupBy(F.col("doc_id").cast("long").alias("_id")).count().where("count > 1").select("_id")
    null_safe = F.col("r._id").eqNullSafe(F.col("t._id"))
    once = rows.alias("r").join(repeated.alias("t"), null_safe, "left_anti")
    again = rows.alias("r").join(repeated.alias("t"), null_safe, "left_semi").dropDuplicates(["_id", "_sha", "_points"])
    return once.unionByName(again).select("_row.*")
