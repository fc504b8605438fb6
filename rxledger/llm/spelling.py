"""Spelling variants in a corpus: words one letter apart, and the common form each rare one stands for.

Two words one edit apart agree before the edit or after it. So words that agree in
one half form a partition, which is what a machine that reads pairs of words is in
after that half. In each partition the rest of the words becomes a minimised
acceptor. Composing it with a transducer that makes exactly one edit and with the
acceptor again lists the pairs, without comparing all words of a partition.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm import text as T
from rxledger.session import written

#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
#: Partitions with more words or more free letters are split by agreement in more letters.
PARTITION_WORDS = 20_000
FREE_LETTERS = 32
#: States that a task keeps for its next partitions.
KEPT_STATES = 100_000


def word_counts(docs: DataFrame, letters: str = "A-Za-zÀ-ÿ", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Runs of ``letters`` of at least ``least_length`` with their occurrences (n), A-Z in lower case; null texts have none."""
    runs = re.compile(f"[{letters}]{{{least_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for part in (p for b in batches for p in T.pieces(b)):
            for text in pc.ascii_lower(part.column("text")):
                counts.update(runs.findall(text.as_py() or ""))
            if len(counts) > COUNTED_WORDS:
                yield flush()
        yield flush()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Acceptors:
    """Minimised acceptors of small sets of words; equal rests of words are one state."""

    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.both: dict[tuple[int, int], list[str]] = {}
        self.edited: dict[tuple[int, int], list[tuple[str, str]]] = {}

    def accept(self, words: list[str]) -> int:
        """The first state of an acceptor of ``words`` (sorted, distinct)."""
        final = bool(words) and not words[0]
        arcs = {c: self.accept([w[1:] for w in own]) for c, own in groupby(words[final:], key=lambda w: w[0])}
        state = self.known.setdefault((final, *arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
            self.final.append(final)
        return state

    def common(self, p: int, q: int) -> list[str]:
        """What both states accept."""
        if (p, q) not in self.both:
            found = [""] if self.final[p] and self.final[q] else []
            for c in self.arcs[p].keys() & self.arcs[q].keys():
                found += [c + rest for rest in self.common(self.arcs[p][c], self.arcs[q][c])]
            self.both[p, q] = found
        return self.both[p, q]

    def one_edit(self, p: int, q: int) -> list[tuple[str, str]]:
        """Pairs of words that ``p`` and ``q`` accept, the second with one letter replaced or inserted.

        Of two words with the same letters replaced, the pair in alphabetical order is
        listed. An inserted letter differs from the next one, so a pair is there once.
        """
        if (p, q) not in self.edited:
            found = []
            for d, after in self.arcs[q].items():
                found += [(rest, d + rest) for rest in self.common(p, after) if rest[:1] != d]
                for c, before in self.arcs[p].items():
                    if c < d:
                        found += [(c + rest, d + rest) for rest in self.common(before, after)]
                    elif c == d:
                        found += [(c + x, c + y) for x, y in self.one_edit(before, after)]
            self.edited[p, q] = found
        return self.edited[p, q]


def near_pairs(words: dict[str, str], free: int, at_end: bool, machine: Acceptors) -> Iterator[tuple[str, str]]:
    """Pairs of words of one partition that are one edit apart, each pair in one partition only.

    ``words`` has each word by the letters that the partition leaves free. Shorter
    words have ``free`` of them, others one more. A letter inserted after the free ones
    is left to the partition in which the next letters are free, unless the word is ``at_end``.
    """
    if len(words) < 2:
        return
    if free <= FREE_LETTERS:
        rests = sorted(words)
        for x, y in machine.one_edit(machine.accept([r for r in rests if len(r) == free]), machine.accept(rests)):
            if at_end or y[:-1] != x:
                yield words[x], words[y]
        return
    half = free // 2
    for _, group in groupby(sorted(words), key=lambda r: r[:half]):
        yield from near_pairs({r[half:]: words[r] for r in group}, free - half, at_end, machine)
    ends = sorted(words, key=lambda r: r[half - free :])
    for _, group in groupby(ends, key=lambda r: r[half - free :]):
        yield from near_pairs({r[: half - free]: words[r] for r in group}, half, False, machine)


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in the order of their partition in; both directions of each pair of near words out."""
    rows = chain.from_iterable(zip(*(b.column(c).to_pylist() for c in ("part", "word", "n"))) for b in batches)
    found: list[tuple[str, str, int]] = []
    machine = Acceptors()

    def flush() -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 3
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])

    for part, group in groupby(rows, key=lambda r: r[0]):
        counts = {word: n for _, word, n in group}
        length, head, tail = part.split(" ")
        words = {w[len(head) : len(w) - len(tail)]: w for w in counts}
        for a, b in near_pairs(words, int(length) - len(head) - len(tail), not tail, machine):
            found += [(a, b, counts[b]), (b, a, counts[a])]
        if len(found) > COUNTED_WORDS // 10:
            yield flush()
        if len(machine.arcs) > KEPT_STATES:
            machine = Acceptors()
    yield flush()


def _halved(words: DataFrame) -> DataFrame:
    """Each word in two partitions: that of words with the same first half of its free letters, and of those with the same second half.

    The free letters are those from ``head`` on that leave ``tail``, in a word of ``length`` letters.
    """
    free = F.col("length") - F.col("head") - F.col("tail")
    first = F.struct((F.col("head") + F.floor(free / 2).cast("int")).alias("head"), F.col("tail"))
    second = F.struct(F.col("head"), (F.col("tail") + free - F.floor(free / 2).cast("int")).alias("tail"))
    halves = words.select("word", "n", "length", F.explode(F.array(first, second)).alias("h")).select("word", "n", "length", "h.*")
    agreed = (F.col("length").cast("string"), F.expr("left(word, head)"), F.expr("right(word, tail)"))
    return halves.withColumn("part", F.concat_ws(" ", *agreed))


def _partitions(words: DataFrame, most: int) -> DataFrame:
    """Words by partition, none of which has over ``most`` words as long as it leaves two letters free.

    A word meets longer ones among words of its own length, and shorter ones among words of theirs.
    """
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    words = _halved(words.select("word", "n", lengths, F.lit(0).alias("head"), F.lit(0).alias("tail")))
    done = None
    while True:
        large = words.where("length - head - tail > 1").groupBy("part").count().where(F.col("count") > most).select("part")
        large = written(large, "large-partitions")
        small = words if large.isEmpty() else words.join(large, "part", "left_anti")
        small = small.select("part", "word", "n")
        done = small if done is None else done.union(small)
        if large.isEmpty():
            return done
        words = written(_halved(words.join(large, "part", "left_semi").drop("part")), "partitions")


def _roots(forms: DataFrame, most: int, factor: int) -> DataFrame:
    """The last form of each word (columns word, form), by doubling the steps taken until the longest chain is covered."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(2, math.log(max(most, 2), factor))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def spelling_variants(words: DataFrame, factor: int = 5, partition_words: int = PARTITION_WORDS) -> DataFrame:
    """Each word with its common form, if it looks like a variant.

    ``words`` has distinct words and their occurrences (word, n), as ``word_counts``
    returns them. Two words are near if one inserted, deleted or replaced letter
    makes them equal. A word's form is its near word with the most occurrences (ties: the first in
    code-point order) if it has at least ``factor`` (2 or more) times as many, else null. Its root is
    where following forms ends, itself if it has no form. Rows with a null or empty word
    or a null n are left out. Returns word, form, root, n, n_near and form_n.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more")
    words = written(words.where("word <> '' and n is not null").select("word", "n"), "words")
    parts = _partitions(words, partition_words)
    near = parts.repartition("part").sortWithinPartitions("part").mapInArrow(_near_words, "word string, near string, near_n long")
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= factor * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"))
    found = written(found, "forms")
    most = words.agg(F.max("n")).first()[0] or 1
    roots = _roots(found.where("form is not null"), most, factor)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
