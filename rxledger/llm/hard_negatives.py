"""Hard negatives for contrastive training, by exact integer scores of all anchors against all rows.

Anchors and candidates are dealt into the cells of a grid, so that a task holds a
block of each, whatever the size of the tables. Their scores are one matrix
product, multiplied by Strassen's recursion on whole numbers. Each cell keeps the
best few per anchor, which are merged across cells. Positives come first, as the
window for negatives depends on them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.session import written

#: Rows of either side in a cell of the grid, and anchors multiplied at once.
CELL_ROWS = 4096
TILE_ROWS = 256
#: Matrices with a side of at most this are multiplied directly.
LEAST_SIDE = 16


def multiply(a: np.ndarray, b: np.ndarray, least: int = LEAST_SIDE) -> np.ndarray:
    """The exact product of two int64 matrices, with seven products of quarters instead of eight.

    Odd sides are padded with zeros. Sums wrap around at 64 bits, so the result is
    exact if it fits itself, whatever the intermediate sums do.
    """
    m, k, n = *a.shape, b.shape[1]
    if min(m, k, n) <= least:
        return a @ b
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    (a11, a12), (a21, a22) = (np.split(half, 2, axis=1) for half in np.split(a, 2))
    (b11, b12), (b21, b22) = (np.split(half, 2, axis=1) for half in np.split(b, 2))
    both, lower = multiply(a11 + a22, b11 + b22, least), multiply(a21 + a22, b11, least)
    right, left = multiply(a11, b12 - b22, least), multiply(a22, b21 - b11, least)
    upper = multiply(a11 + a12, b22, least)
    top, bottom = multiply(a21 - a11, b11 + b12, least), multiply(a12 - a22, b21 + b22, least)
    product = np.block([[both + left - upper + bottom, right + upper], [lower + left, both - lower + right + top]])
    return product[:m, :n]


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable rows with whole components ``floor(scale * x)``; a repeated vec_id counts once, with its least label and vector."""
    def unusable(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", unusable))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long")))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")).select("vec_id", "v.label", "v.vector")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    column = column.combine_chunks()
    lengths, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    matrix = np.zeros((len(column), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _ranked(scores: np.ndarray) -> np.ndarray:
    """For each row of scores, the columns from the highest score down; ties stay in their order."""
    return np.argsort(~scores, axis=1, kind="stable")


def _width(*tables: pa.Table) -> int:
    return max(int(t.column("vector").combine_chunks().value_lengths().to_numpy().max()) for t in tables)


def _positives(count: int):
    """The best rows of each anchor's own label in a cell, multiplied label by label."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
        if anchors.num_rows and rows.num_rows:
            rows, width = rows.sort_by("vec_id"), _width(anchors, rows)
            a, b = _matrix(anchors.column("vector"), width), _matrix(rows.column("vector"), width)
            a_ids, b_ids, a_labels, b_labels = (t.column(c).to_numpy() for c in ("vec_id", "label") for t in (anchors, rows))
            for label in np.intersect1d(a_labels, b_labels):
                own, ids = np.flatnonzero(a_labels == label), b_ids[b_labels == label]
                for part in np.array_split(own, -(-len(own) // TILE_ROWS)):
                    scores = multiply(a[part], b[b_labels == label].T)
                    best = _ranked(scores)[:, : count + 1]  # one more, as the anchor may be among them
                    anchor = np.repeat(a_ids[part], best.shape[1])
                    near, score = ids[best].ravel(), np.take_along_axis(scores, best, 1).ravel()
                    found.append(tuple(x[anchor != near] for x in (anchor, near, score)))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found)))))

    return run


def _negatives(count: int, window: tuple[int, int]):
    """For each anchor and positive, the best rows of other labels in a cell whose scores are in the window."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, int, int]] = []
        if anchors.num_rows and rows.num_rows:
            rows, width = rows.sort_by("vec_id"), _width(anchors, rows)
            a, b = _matrix(anchors.column("vector"), width), _matrix(rows.column("vector"), width)
            ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
            anchor_rows = anchors.select(["vec_id", "label", "positives"]).to_pylist()
            for begin in range(0, len(a), TILE_ROWS):
                scores = multiply(a[begin : begin + TILE_ROWS], b.T)
                for anchor, own, order in zip(anchor_rows[begin:], scores, _ranked(scores)):
                    order = order[labels[order] != anchor["label"]]
                    falling = ~own[order]  # rises where scores fall, as searching needs
                    for positive in anchor["positives"]:
                        most, least = positive["score"] * window[1] // 100, -(-positive["score"] * window[0] // 100)
                        first, end = np.searchsorted(falling, ~most), np.searchsorted(falling, ~least, side="right")
                        near = order[first : min(end, first + count)]
                        found += [(anchor["vec_id"], positive["id"], positive["score"], i, s) for i, s in zip(ids[near].tolist(), own[near].tolist())]
        columns = list(zip(*found)) or [[]] * 5
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})

    return run


def _in_cells(anchors: DataFrame, rows: DataFrame, grid: tuple[int, int], run: Callable, schema: str) -> DataFrame:
    """``run`` on every block of anchors with every block of rows."""
    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))

    left = anchors.withColumn("across", block(grid[0])).withColumn("down", every(grid[1]))
    right = rows.withColumn("down", block(grid[1])).withColumn("across", every(grid[0]))
    return left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInArrow(run, schema)


def _best(found: DataFrame, keys: list[str], score: str, row: str, count: int) -> DataFrame:
    """The first ``count`` rows of each key with their rank; highest scores first, ties by id."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: int = 256, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Rows of other labels that score nearly as high for an anchor as its positives do.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on
    vec_id or label. Scores are inner products of the components ``floor(scale * x)``
    as whole numbers. An anchor's positives are its ``positives`` best rows of the
    same label but for itself. For each of them come up to ``negatives`` rows of other labels
    whose score is from ``window[0]`` to ``window[1]`` percent of the positive's.
    Higher scores come first, ties by the smaller vec_id.

    Rows with a null vec_id, label or vector, or a component that is null or not
    finite, take no part. A vec_id that is there twice counts once, with its least
    label and vector. Vectors of unequal lengths are compared as if the shorter one
    ended in zeros. Scores must fit in 64 bits. Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score; anchors without
    positives or without rows in the window have none.
    """
    rows = written(whole_vectors(vectors, scale), "vectors")
    anchors = rows.where(is_anchor)
    grid = tuple(max(1, -(-side.count() // cell_rows)) for side in (anchors, rows))
    found = _in_cells(anchors, rows, grid, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = _best(found, ["anchor_id"], "positive_score", "positive_id", positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    anchors = written(anchors.join(best, "vec_id"), "anchors")
    found = _in_cells(anchors, rows, grid, _negatives(negatives, window),
                      "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
