"""License notices in texts by diagonal voting, in DataFrame functions only.

Every pair of neighbouring words of a text is joined to the places where licence
templates have it. Where a text repeats a template, the distance between both
places stays the same: such pairs lie on one diagonal. A full diagonal is the
template word for word. A changed or missing word moves the rest to a diagonal next
to it, so neighbouring ones are merged before judging how much of the template is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Names of licences; a text has them word for word or not at all.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of the notices that the licences ask for; they may be slightly changed.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit-notice",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache-2.0-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-notice",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0-notice",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
}
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_templates(spark: SparkSession) -> DataFrame:
    """The templates above: text, label and whether it has to be there word for word (exact)."""
    rows = [F.struct(F.lit(text).alias("text"), F.lit(label).alias("label"), F.lit(texts is PHRASES).alias("exact"))
            for texts in (PHRASES, NOTICES) for text, label in texts.items()]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _pairs(text: Column) -> Column:
    """Each word of a text with the next one; null stands for the pair of the last word."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    # A transform over one array, as a plain expression would find the words twice.
    return F.transform(F.array(words), lambda w: F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b)))[0]


def _voted(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """A row per text, template and diagonal with the template's pairs found there, and one without template that has the text's length."""
    known = templates.withColumn("template", F.xxhash64("text", "label", "exact")).dropDuplicates(["template"])
    known = known.select("template", "label", "exact", _pairs(F.col("text")).alias("pairs"))
    known = known.select("template", "label", "exact", (F.size("pairs") - 1).alias("size"), F.posexplode("pairs").alias("place", "known")).where("known is not null")
    known = known.withColumn("hash", F.xxhash64("known"))
    pairs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), _pairs(F.col("text")).alias("pairs"))
    pairs = pairs.select("row", "doc_id", F.posexplode_outer("pairs").alias("at", "pair"))
    found = pairs.join(known, (F.xxhash64("pair") == F.col("hash")) & (F.col("pair") == F.col("known")), "left")
    found = found.where("template is not null or pair is null")
    keys = "row", "doc_id", "template", "label", "exact", "size"
    return found.groupBy(*keys, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), (F.coalesce(F.max("at"), F.lit(-1)) + 1).alias("n_words"))


def scan_licenses(docs: DataFrame, templates: DataFrame, least: float = 0.8, shift: int = 3) -> DataFrame:
    """Which license templates every text holds.

    A word is a run of letters and digits, or of characters beyond ASCII. A template
    counts where all its pairs of words are on one diagonal or, if it isn't exact, at least
    the share ``least`` of them on diagonals of which each is at most ``shift`` from the next.

    Null and empty texts hold none. A row that is there twice comes out twice. Templates
    need two words or more; a repeated template counts once. ``templates`` (text,
    label, exact) should be small enough for Spark to broadcast. Returns a row per row of
    ``docs``: doc_id, n_words, n_exact (places of exact templates), first_word and last_word
    (their smallest and largest start, from 0), exact_labels and labels (distinct and
    sorted), and score (the largest share of a template found; 0 if none counts).
    """
    voted = _voted(docs, templates)
    order = Window.partitionBy("row", "template", "exact").orderBy("diagonal")
    apart = F.when(F.col("exact"), 0).otherwise(shift)
    begins = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > apart, F.lit(True)).cast("int")
    merged = voted.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
    merged = merged.groupBy("row", "doc_id", "template", "label", "exact", "size", "run").agg(
        F.max("n_words").alias("n_words"), F.min("diagonal").cast("long").alias("start"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.col("size")).alias("share"))
    verified = F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(least)
    exact = verified & F.col("exact")

    def labels(condition: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(condition, F.col("label"))))

    return merged.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("template").isNull(), F.col("n_words"))).cast("long").alias("n_words"), F.count_if(exact).alias("n_exact"),
        F.min(F.when(exact, F.col("start"))).alias("first_word"), F.max(F.when(exact, F.col("start"))).alias("last_word"),
        labels(exact).alias("exact_labels"), labels(verified).alias("labels"),
        F.coalesce(F.max(F.when(verified, F.col("share"))), F.lit(0.0)).alias("score")).drop("row")
