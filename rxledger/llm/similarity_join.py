"""Near-duplicate documents by Jaccard similarity of word shingles, without losing a pair.

Two sets as similar as asked must share shingles early on in any common order.
The order used here puts shingles that few documents have first, so a document
with enough shingles of its own drops out at once. What is left is indexed by
single shingles where they are rare. Frequent ones, which only members of large
groups of copies reach, are indexed by pairs of neighbours in a longer prefix.
Documents that share an index entry are then compared by their whole sets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.llm import text as T
from rxledger.llm.exact_dedup import golomb_decode, golomb_encode
from rxledger.operators.components import connected_components
from rxledger.session import written

BLOCK_ROWS = 4096
PRINT_BITS = 40
#: Shingles in fewer documents than two to this power are indexed alone.
RARE_CLASS = 5

BLOCK = "block long, ids array<long>, sizes array<long>, keys array<binary>, prefixes array<binary>"
SETS = "doc_id long, size long, key binary, own long, entries array<long>"
COMPARED = "a long, b long, linked boolean, size int, long int, short int, differing array<long>"


class Bounds:
    """How much two similar sets must share; ``part`` / ``whole`` is the least similarity.

    From 0.7 on, similar sets that aren't equal have at least two more shingles in
    common than they differ in, which the index of neighbouring pairs relies on.
    """

    def __init__(self, similarity: float) -> None:
        if not 0.7 <= similarity <= 1:
            raise ValueError("similarity must be from 0.7 to 1")
        self.part, self.whole = round(similarity * 10_000), 10_000

    def prefix(self, size: int) -> int:
        """Length of the prefix of a set, such that two similar ones share neighbours.

        Let sets of a and b >= a shingles have c in common and differ in d, and let
        their prefixes leave out e(a) and e(b) >= e(a). Then s >= c - e(b) common ones
        are in both prefixes. The others there, a + b - e(a) - e(b) - 2 * s, include common
        ones that only one prefix reaches. In any order, each parts at most one of the
        s - 1 pairs of neighbours. So a pair is left if 2 * e(b) - e(a) <= c - d - 2.
        At a similarity of t or more, c - d >= (2t - 1) / (1 + t) * (a + b), and as
        a >= t * b, that is at least k * (2 * b - a) with k = (2t - 1) / (2 - t).
        Leaving out k * size - 3, rounded down, or nothing, meets the condition.
        """
        return size - max(0, size * (2 * self.part - self.whole) // (2 * self.whole - self.part) - 3)

    def shared(self, size: int) -> int:
        """At least so many shingles are in both prefixes of similar sets, if ``size`` is one's size.

        More than the others in them by two, so a third of both lengths and two.
        """
        least = -(-size * self.part // self.whole)
        return -(-(self.prefix(size) + self.prefix(least) + 2) // 3)

    def similar(self, common: int, a: int, b: int) -> bool:
        return common * self.whole >= self.part * (a + b - common)

    def reach(self, differing: int, size: int, leader: int) -> tuple[int, int]:
        """How far to look into a document's differences from its leader for one shared with a partner.

        Sets a and b are similar if they differ in at most k * (a + b) shingles. Two
        sets differ by their differences from the leader, less twice what those share.
        So a partner shares more than half of them, corrected for the sizes, if the
        partner isn't similar to the leader (second figure); at least one in any case
        in which this document isn't (first figure).
        """
        k = (self.whole - self.part) / (self.whole + self.part)
        least = max(1, int(np.ceil((differing - k * (size + leader)) / 2 - 1e-9)))
        most = max(1, int(np.floor((differing - k * (size - leader)) / 2 + 1e-9)))
        return differing - least + 1, differing - most + 1


def _set_key(runs: np.ndarray) -> bytes:
    """A 128-bit fingerprint of a set."""
    return np.array([T.mix(runs).sum(dtype=np.uint64), T.mix(runs ^ T.MULTIPLIER).sum(dtype=np.uint64)]).tobytes()


def _packed(prints: np.ndarray) -> bytes:
    return prints.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def _unpacked(code: bytes) -> np.ndarray:
    wide = np.zeros((len(code) // 5, 8), np.uint8)
    wide[:, 3:] = np.frombuffer(code, np.uint8).reshape(-1, 5)
    return wide.reshape(-1).view(">u8").astype(np.int64)


def _make_blocks(words: int, bounds: Bounds):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = TaskContext.get().partitionId() << 24, []

        def flush() -> pa.RecordBatch:
            columns = [pa.array([c], pa.list_(k)) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))]
            return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), *columns], ["block", "ids", "sizes", "keys", "prefixes"])

        for part in (p for b in batches for p in T.pieces(b)):
            hashes, offsets = T.words(part.column("text"))
            for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                runs = T.shingles(hashes[offsets[i] : offsets[i + 1]], words)
                prefix = runs[: bounds.prefix(len(runs))]
                rows.append((doc_id, len(runs), _set_key(runs), _packed(T.mix(prefix) >> np.uint64(64 - PRINT_BITS))))
                if len(rows) == BLOCK_ROWS:
                    yield flush()
                    block, rows = block + 1, []
        if rows:
            yield flush()

    return run


def _distinct_prefixes(keys: list[bytes], prefixes: list[bytes]) -> dict[bytes, np.ndarray]:
    """Prefix fingerprints of a block, with equal sets once."""
    return {k: _unpacked(p) for k, p in zip(keys, prefixes)}


def _ask(owners: int):
    """For each block, the compressed fingerprints of its prefixes, split by owner, and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = _distinct_prefixes(row["keys"], row["prefixes"])
                prints, counts = np.unique(np.concatenate(list(own.values())), return_counts=True)
                cuts = np.searchsorted((prints * owners) >> PRINT_BITS, np.arange(owners + 1))
                found = [(row["block"], o, golomb_encode(prints[s:e]), zlib.compress(counts[s:e].astype(np.uint32).tobytes(), 1))
                         for o, (s, e) in enumerate(zip(cuts[:-1], cuts[1:])) if e > s]
                columns = list(zip(*found)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                                                 ["block", "owner", "prints", "counts"])

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """For each message of one owner, the frequency class (bits of the count) of each fingerprint."""
    lists = [golomb_decode(m.as_py()) for m in asked.column("prints")]
    counts = [np.frombuffer(zlib.decompress(m.as_py()), np.uint32) for m in asked.column("counts")]
    prints, where = np.unique(np.concatenate(lists), return_inverse=True)
    total = np.bincount(where, np.concatenate(counts))
    classes = np.floor(np.log2(total)).astype(np.uint8)[where]
    ends = np.cumsum([len(x) for x in lists])
    codes = [zlib.compress(classes[e - len(x) : e].tobytes(), 1) for x, e in zip(lists, ends)]
    return pa.table({"block": asked.column("block"), "owner": asked.column("owner"), "classes": pa.array(codes, pa.binary())})


def index_entries(prints: np.ndarray, classes: np.ndarray, size: int, bounds: Bounds) -> np.ndarray:
    """What a document is indexed by: single rare shingles and neighbouring pairs of frequent ones.

    Similar sets share ``shared`` shingles or more in their prefixes. In order of
    class, the first of them is among the first ``reach``. If it is rare, it is an entry of
    both. If not, all shared ones are frequent; the prefixes are long enough that
    two shared ones stand side by side in both documents.
    """
    order = np.lexsort((prints, classes))
    prints, classes = prints[order], classes[order]
    reach = len(prints) - min(len(prints), bounds.shared(size)) + 1
    unique, rare = np.searchsorted(classes, [1, RARE_CLASS])
    single = prints[unique : min(rare, reach)]
    if rare >= reach:
        return single
    tail = prints[rare:].astype(np.uint64)
    pairs = T.mix(tail[:-1] * T.MULTIPLIER + tail[1:]) | np.uint64(1 << 63)
    return np.concatenate([single, pairs.view(np.int64), tail[:1].view(np.int64) if len(tail) == 1 else tail[:0].view(np.int64)])


def _index(bounds: Bounds):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = _distinct_prefixes(row["keys"], row["prefixes"])
                prints = np.unique(np.concatenate(list(own.values())))
                answers = sorted(row["answers"] or [], key=lambda a: a["owner"])
                classes = np.frombuffer(b"".join(zlib.decompress(a["classes"]) for a in answers), np.uint8)
                entries, own_counts, first = [], [], set()
                for key, size in zip(row["keys"], row["sizes"]):
                    new = key not in first and size > 0
                    first.add(key)
                    known = classes[np.searchsorted(prints, own[key])]
                    entries.append(index_entries(own[key], known, size, bounds) if new else [])
                    own_counts.append(int((known == 0).sum()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(row["sizes"], pa.int64()), pa.array(row["keys"], pa.binary()), pa.array(own_counts, pa.int64()),
                     pa.array(entries, pa.list_(pa.int64()))], ["doc_id", "size", "key", "own", "entries"])

    return run


def indexed_sets(docs: DataFrame, words: int, bounds: Bounds) -> DataFrame:
    """Every document's set size, fingerprint and index entries (of equal sets in a block, the first has them)."""
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = written(docs.mapInArrow(_make_blocks(words, bounds), BLOCK), "prefixes")
    asked = blocks.select("block", "keys", "prefixes").mapInArrow(_ask(owners), "block long, owner int, prints binary, counts binary")
    answers = asked.groupBy("owner").applyInArrow(_answer, "block long, owner int, classes binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("owner", "classes")).alias("answers"))
    found = blocks.join(answers.hint("shuffle_hash"), "block", "left").mapInArrow(_index(bounds), SETS)
    return written(found.withColumn("row", F.monotonically_increasing_id()), "sets")


def _whole_sets(words: int):
    """Texts of candidates in, their whole sets out; texts that only share a doc_id are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in T.pieces(b)):
            hashes, offsets = T.words(part.column("text"))
            found = []
            for i, (row, key) in enumerate(zip(part.column("row").to_pylist(), part.column("key").to_pylist())):
                runs = T.shingles(hashes[offsets[i] : offsets[i + 1]], words)
                if _set_key(runs) == key:
                    found.append((row, runs.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r for r, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())], ["row", "runs"])

    return run


def _compare(bounds: Bounds):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, sizes, reaches, differing = [], [], [], []
            for a, b in zip(batch.column("a_runs"), batch.column("b_runs")):
                x, y = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                other = np.setxor1d(x, y, assume_unique=True)
                linked.append(bounds.similar((len(x) + len(y) - len(other)) // 2, len(x), len(y)))
                sizes.append(len(y))
                reaches.append(bounds.reach(len(other), len(y), len(x)))
                differing.append(other.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_()), pa.array(sizes, pa.int32()),
                 pa.array([r[0] for r in reaches], pa.int32()), pa.array([r[1] for r in reaches], pa.int32()), pa.array(differing, pa.list_(pa.int64()))],
                ["a", "b", "linked", "size", "long", "short", "differing"])

    return run


def _compared(pairs: DataFrame, sets: DataFrame, bounds: Bounds) -> DataFrame:
    """The given pairs of rows with whether their whole sets are similar, and where they differ."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("row").alias(end), F.col("runs").alias(f"{end}_runs")), end)
    return written(pairs.mapInArrow(_compare(bounds), COMPARED), "compared")


def _differences(compared: DataFrame, known: DataFrame) -> DataFrame:
    """Where documents differ from their leader, for leaders whose documents aren't all ``known`` to be connected.

    Differences are in order of how many documents share them. Those that come too
    late for a similar partner to share one, and those of connected documents only, are left out.
    """
    compared = compared.join(known.select(F.col("node").alias("b"), "component"), "b", "left").withColumn("component", F.coalesce("component", "b"))
    open_groups = compared.groupBy("a").agg(F.min("linked").alias("done"), F.min("component").alias("least"), F.max("component").alias("most"))
    open_groups = open_groups.where("least < most and not done").select("a")
    member = F.struct("linked", "size", "short", F.size("differing").alias("apart"), F.col("b").alias("row"), "component")
    apart = compared.join(open_groups, "a", "left_semi").select("a", member.alias("m"), "long", F.explode("differing").alias("shingle"))
    apart = written(apart, "differences")
    counts = apart.groupBy("a", "shingle").agg(F.count("*").alias("count"), F.min("m.component").alias("least"), F.max("m.component").alias("most"))
    place = F.row_number().over(Window.partitionBy("a", "m.row").orderBy("count", "shingle"))
    placed = apart.join(counts, ["a", "shingle"]).withColumn("place", place)
    return placed.where("least < most and place <= if(m.linked, m.short, long)").select("a", "shingle", "m", "place")


def _partners(placed: DataFrame, bounds: Bounds) -> DataFrame:
    """Pairs of unconnected documents that share a difference from their leader early enough to be similar."""
    k = (bounds.whole - bounds.part) / (bounds.whole + bounds.part)
    away = placed.where("not m.linked").select("a", "shingle", F.col("m").alias("x"), F.col("place").alias("x_place"))
    others = placed.where("place <= m.short").select("a", "shingle", F.col("m").alias("y"), F.col("place").alias("y_place"))
    once = F.expr("x.component <> y.component and (y.linked or (x_place <= x.short and x.row < y.row))")
    least = (F.col("x.apart") + F.col("y.apart") - k * (F.col("x.size") + F.col("y.size"))) / 2
    most = 1 + F.least(F.col("x.apart") - F.col("x_place"), F.col("y.apart") - F.col("y_place"))
    pairs = away.join(others, ["a", "shingle"]).where(once & (most >= least - 1e-6))
    return pairs.select(F.least("x.row", "y.row").alias("a"), F.greatest("x.row", "y.row").alias("b")).distinct()


def _links(entries: DataFrame, sets: DataFrame, bounds: Bounds) -> DataFrame:
    """Similar pairs (a, b) that connect all similar documents, without comparing all pairs of an entry.

    Every document is compared with the leader of each of its entries, the one
    with the fewest shingles of its own. This connects nearly all members of a group of
    copies, through one leader or another, and connected documents need no comparison. Any other
    similar pair must share some of what sets it apart from the leader. These differences are few and
    mostly unique, so indexing them, rare ones first, leaves next to nothing to compare. A shared
    one that comes late in the order rules a pair out if too few can follow it.
    """
    leaders = entries.groupBy("entry").agg(F.min(F.struct("own", "row"))["row"].alias("a"))
    pairs = entries.join(leaders, "entry").where("a <> row").select("a", F.col("row").alias("b")).distinct()
    compared = _compared(pairs, sets, bounds)
    links = compared.where("linked").select("a", "b")
    placed = written(_differences(compared, connected_components(links)), "differences")
    more = _compared(_partners(placed, bounds), sets, bounds)
    return links.union(more.where("linked").select("a", "b"))


def _classes(docs: DataFrame, words: int, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Every row's set (doc_id, size, key), and the group of each distinct set (key, size, group)."""
    bounds = Bounds(similarity)
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    found = indexed_sets(docs, words, bounds)
    # Equal sets in other blocks have the same entries; the first row of each set stands for all.
    first = found.where("size > 0").groupBy("key", "size").agg(F.min("row").alias("row"))
    entries = found.select("row", "size", "key", "doc_id", "own", F.explode("entries").alias("entry")).join(first.select("row"), "row", "left_semi")
    shared = entries.groupBy("entry").count().where("count > 1").select("entry")
    entries = written(entries.join(shared, "entry", "left_semi"), "entries")
    wanted = entries.groupBy("row").agg(F.first("doc_id").alias("id"), F.first("key").alias("key"))
    texts = docs.join(wanted.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("id"))).select("row", "key", "text")
    sets = written(texts.mapInArrow(_whole_sets(words), "row long, runs binary").dropDuplicates(["row"]), "shingles")
    groups = connected_components(_links(entries, sets, bounds))
    classes = first.join(groups.withColumnRenamed("node", "row"), "row", "left").select("key", "size", F.coalesce("component", "row").alias("group"))
    return found, classes


def similar_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of ``similarity`` (0.7 to 1) or more.

    A document's set holds its distinct runs of ``words`` words, A-Z in lower
    case; a shorter text is one run. Null texts and texts without words have an
    empty set and stand alone. Rows that repeat a doc_id are judged each by their
    own text. Only doc_id and text are read.

    Returns doc_id, n_shingles and component_id (the smallest doc_id of the
    group), a row per row of ``docs``.
    """
    found, classes = _classes(docs, words, similarity)
    members = found.select("doc_id", "size", "key").join(classes, ["key", "size"], "left")
    smallest = members.where("size > 0").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    members = members.join(smallest, "group", "left")
    return members.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group; all columns stay.

    It is the row with the smallest doc_id (null last). Each row is judged by its own text, so an
    unrelated text stays even if its doc_id is that of a copy. ``docs`` is written first, as its rows are numbered.
    """
    row = "_" * (1 + max(map(len, docs.columns)))  # a name that no column has
    numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    found, classes = _classes(numbered.select(F.col(row).alias("doc_id"), "text"), words, similarity)
    members = found.where("size > 0").select(F.col("doc_id").alias(row), "size", "key").join(classes, ["key", "size"]).select(row, "group")
    members = written(members.join(numbered.select(row, F.col("doc_id").alias("id")), row), "members")
    stays = members.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", F.col(row).alias("row")))["row"].alias("stays"))
    gone = members.join(stays, "group").where(F.col(row) != F.col("stays")).select(row)
    return numbered.join(gone.hint("shuffle_hash"), row, "left_anti").drop(row)
