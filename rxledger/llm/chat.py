"""Rebuilding conversations from event logs and rendering them for training, in DataFrame functions only.

The template puts each message between a header and an end mark:
``### role: text</turn>``. A backslash escapes what could be mistaken for
either, so the rendered text can be read back without loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, END = "### ", "</turn>"


def escaped(text: Column) -> Column:
    """A text in which neither a header nor an end mark can begin."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("###"), F.lit("\\#\\#\\#"))
    return F.replace(text, F.lit(END), F.lit("<\\/turn>"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into the messages that its conversations ended with.

    Events have conv_id, message (its place in the conversation), seq (the order
    of events), kind, role and text. A ``delta`` appends its text; an ``edit``
    replaces all text so far; a ``regenerate`` throws it away and starts anew with
    its own text. Null texts count as empty, null kinds as deltas. The role is
    that of the last event that names one, or empty. Events that tie in seq are
    taken in the order of their kind and text; an event delivered twice counts
    once. Returns conv_id, message, role and text.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_set(event)).alias("log"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
    )
    numbered = F.transform("log", lambda e, i: F.struct(i.alias("i"), e["kind"].alias("kind"), e["text"].alias("text")))
    folded = folded.withColumn("log", numbered)
    fresh = F.array_max(F.transform("log", lambda e: F.when(e["kind"] != "delta", e["i"]).otherwise(0)))
    folded = folded.withColumn("fresh", fresh)
    valid = F.filter("log", lambda e: e["i"] >= F.col("fresh"))
    text = F.array_join(F.transform(valid, lambda e: e["text"]), "")
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def rendered(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One training text per conversation and the spans of it that the loss covers.

    ``loss`` lists the start (from 1) and length, in code points, of the texts of
    role ``learn``. Returns conv_id, n_turns, formatted and loss.
    """
    head = F.concat(F.lit(OPEN), F.replace(escaped(F.col("role")), F.lit(":"), F.lit("\\:")), F.lit(": "))
    m = messages.select("conv_id", "message", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    m = m.withColumn("piece", F.concat("head", "body", F.lit(END)))
    order = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = F.sum(F.length("piece").cast("long")).over(order)
    start = ends - len(END) - F.length("body") + 1
    span = F.when(F.col("role") == learn, F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    m = m.select("conv_id", F.struct("message", "piece", span.alias("span")).alias("turn"))
    whole = m.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss"),
    )


def parsed(formatted: Column) -> Column:
    """The roles and texts of a rendered conversation, as an array of structs."""
    pieces = F.split(formatted, END)
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    head = r"(?s)^### ((?:\\.|[^:\\])*): (.*)$"
    return F.transform(pieces, lambda p: F.struct(
        unescaped(F.regexp_extract(p, head, 1)).alias("role"), unescaped(F.regexp_extract(p, head, 2)).alias("text")))


def conversation_digests(events: DataFrame) -> DataFrame:
    """What can be read back from the rendered conversations, in short form for comparison.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of
    each turn), loss_chars and loss_sha256 (all text under the loss) and formatted_chars.
    """
    texts = rendered(final_messages(events))
    turns = F.array_join(F.transform(parsed(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss", lambda s: unescaped(F.substring(F.col("formatted"), s["start"].cast("int"), s["length"].cast("int")))), "")
    read = texts.select("conv_id", "n_turns", turns.alias("turns"), loss.alias("text"), F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("text").cast("long").alias("loss_chars"),
                       F.sha2("text", 256).alias("loss_sha256"), "formatted_chars")
