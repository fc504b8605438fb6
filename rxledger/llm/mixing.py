"""Mixing sources to target weights by pivotal dependent rounding, in DataFrame functions only.

Every document of a source should be taken target / size times, a fraction.
Rounding each on its own would let the total drift; pivotal rounding pairs two
fractions and moves words from one to the other, at random but fairly, until one
of them is whole. Blocks of documents are folded in parallel; the one fraction
that each block leaves goes to the next level of a reduction tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.session import written

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 128


def word_count(text: Column) -> Column:
    """Number of words, split at ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Words to take from each source (columns source, size).

    Sources in code point order, null last, get the weights in turn and split
    ``share`` times all words by them. No target exceeds ``cap`` times its
    source; what is cut off goes to the others by weight. That is the level at
    which min(cap * size, level * weight) adds up: in order of size / weight, the
    level rises while sources below it are cut off and falls after that.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    s = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int")))
    s = s.withColumn("most", F.col("source_size") * float(cap))
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    upto = full.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("most").over(upto), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))
    s = s.withColumn("level", left / weight)
    s = s.withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("most"), F.col("level") * F.col("weight"))
    return s.select("source", "source_size", "n_docs", target.alias("target"))


def _paired(state: Column, item: Column) -> Column:
    """One pairing: words move to the open document or away from it until one of the two is whole."""
    held = state["open"]

    def with_p(doc: Column, p: Column) -> Column:
        return doc.withField("p", p)

    gain = F.least(held["size"] * (1 - held["p"]), item["size"] * item["p"])
    loss = F.least(held["size"] * held["p"], item["size"] * (1 - item["p"]))
    up = item["u"] * (gain + loss) < loss
    held_full = held["size"] * (1 - held["p"]) <= item["size"] * item["p"]
    held_empty = held["size"] * held["p"] <= item["size"] * (1 - item["p"])
    one, zero = F.lit(1.0), F.lit(0.0)
    whole = F.when(up & held_full, with_p(held, one)).when(up, with_p(item, zero)).when(held_empty, with_p(held, zero)).otherwise(with_p(item, one))
    rest = (
        F.when(up & held_full, with_p(item, item["p"] - gain / item["size"]))
        .when(up, with_p(held, held["p"] + gain / held["size"]))
        .when(held_empty, with_p(item, item["p"] + loss / item["size"]))
        .otherwise(with_p(held, held["p"] - loss / held["size"]))
    )
    return F.struct(rest.alias("open"), F.array_append(state["done"], whole).alias("done"))


def rounded(units: DataFrame, largest: int, seed: int) -> DataFrame:
    """Round the fraction ``p`` of every row to 0 or 1, keeping each source's sum of size * p.

    Takes source, its ``n`` rows and ``base``, doc_id, size and p; ``largest`` is
    the greatest n. The sum moves by less than one document. Returns source,
    doc_id and copies, which is base or one more.
    """
    def noise(level: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(level), F.col("doc_id"), F.col("source")), F.lit(1 << 52)) / float(1 << 52)

    fields = ["doc_id", "size", "p"]
    whole, level = [], 0
    while largest > 1:
        blocks = F.ceil(F.col("n") / BLOCK)
        item = F.struct(noise(level).alias("u"), *fields)
        block = F.pmod(F.xxhash64(F.lit(seed + level), F.col("doc_id")), blocks)
        grouped = units.groupBy("source", "base", blocks.alias("n"), block.alias("block")).agg(F.sort_array(F.collect_list(item)).alias("items"))
        rest = F.slice("items", F.lit(2), F.greatest(F.size("items") - 1, F.lit(0)))
        start = F.struct(F.col("items")[0].alias("open"), F.filter("items", lambda x: F.lit(False)).alias("done"))
        folded = written(grouped.select("source", "base", "n", F.aggregate(rest, start, _paired).alias("state")), "mixing")
        largest, level = -(-largest // BLOCK), level + 1
        done = F.col("state.done") if largest > 1 else F.array_append("state.done", F.col("state.open"))
        whole.append(folded.select("source", "base", F.explode(done).alias("d")).select("source", "base", "d.doc_id", "d.p"))
        units = folded.select("source", "base", "n", "state.open.doc_id", "state.open.size", "state.open.p")
    found = reduce(DataFrame.unionByName, whole or [units.select("source", "base", "doc_id", "p")])
    return found.select("source", "doc_id", (F.col("base") + F.when(noise(level) < F.col("p"), 1).otherwise(0)).alias("copies"))


def _sizes(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size"))


def _taken(sized: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, cap: float = 2.0, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The targets of all sources, and the copies of each source and doc_id that has words.

    Sizes are added up and written once, and what depends on the source alone is
    kept with its target. So no step repeats an earlier one, and plans stay small.
    """
    units = written(sized.groupBy("source", "doc_id").agg(F.sum("size").alias("size")), "sizes")
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n_docs"))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    base = F.floor(times + 1e-9)
    targets = source_targets(sizes, weights, share, cap).withColumns({"base": base, "p": F.greatest(times - base, F.lit(0.0))})
    targets = written(targets, "targets")
    largest = targets.where("p > 0").agg(F.max("n_docs")).first()[0] or 0
    of_source = targets.select(F.col("source").alias("_s"), F.col("n_docs").alias("n"), "base", "p")
    units = units.where("size > 0").withColumn("size", F.col("size").cast("double"))
    units = units.join(of_source, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    copies = units.where("p = 0").select("source", "doc_id", F.col("base").alias("copies"))
    if largest:
        copies = copies.unionByName(rounded(units.where("p > 0"), largest, seed))
    return targets, copies.withColumn("copies", F.col("copies").cast("int"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, cap: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    The mix holds ``share`` times all words, split among sources as
    ``source_targets`` says. Texts that are null or hold no word are never
    taken. Rows that share source and ``doc_id`` are taken together. Null
    sources form one source. Ties and order play no part: chance comes from
    hashes of ``seed`` and ``doc_id``, so reruns agree.

    Returns doc_id, source, size, source_size, target and copies, a row per row
    of ``docs``; an empty table gives none.
    """
    sized = written(_sizes(docs), "sizes")
    targets, taken = _taken(sized, weights, share, cap, seed)
    t = targets.select(F.col("source").alias("_s"), "source_size", "target")
    taken = taken.select(F.col("source").alias("_ps"), F.col("doc_id").alias("_pd"), "copies")
    rows = sized.join(t, F.col("source").eqNullSafe(F.col("_s")))
    rows = rows.join(taken, F.col("source").eqNullSafe(F.col("_ps")) & F.col("doc_id").eqNullSafe(F.col("_pd")), "left")
    copies = F.when(F.col("size") > 0, F.col("copies")).otherwise(0)
    return rows.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix: each document as often as it is taken, numbered by ``copy``; other columns stay."""
    copies = _taken(_sizes(docs), **options)[1].where("copies > 0")
    rows = docs.select(F.struct("*").alias("_row")).alias("r")
    same = F.col("r._row.doc_id").eqNullSafe(F.col("c.doc_id")) & F.col("r._row.source").eqNullSafe(F.col("c.source"))
    rows = rows.join(copies.hint("shuffle_hash").alias("c"), same).where(word_count(F.col("_row.text")) > 0)
    kept = [c for c in docs.columns if c.lower() != "copy"]
    return rows.select(*(F.col(f"_row.`{c}`") for c in kept), F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
