"""Jobs without a closed-form SQL statement, checked against brute force or held-out data."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxledger.operators import propensity as PR
from rxledger.operators.forecast import trend_forecast
from rxledger.operators.identity import identity_clusters
from rxledger.plans import planning
from rxledger.plans.claims import prepared_claims


def test_identity_clusters_of_hand_written_names(spark):
    # Invented names; the groups are worked out by hand.
    groups = [["Dana Moss", "MOSS, DANA", "Moss, Dana, NP"], ["Lee Ann Park", "Park, Lee", "ann park"], ["Park, Kim"], ["Moss, Dan"]]
    names = spark.createDataFrame([(n,) for g in groups for n in g], "name string")
    got = {r.name: (r.cluster, r.cluster_size) for r in identity_clusters(names).collect()}
    assert got == {n: (min(g), len(g)) for g in groups for n in g}


@pytest.mark.parametrize("length", [60, 500])
def test_identity_clusters_follow_chains_of_any_length(spark, length):
    # Invented words: each name shares two words with the next and none further on.
    names = spark.createDataFrame([(f"w{i:04d} w{i + 1:04d} w{i + 2:04d}",) for i in range(length)], "name string")
    got = identity_clusters(names).collect()
    assert {(r.cluster, r.cluster_size) for r in got} == {("w0000 w0001 w0002", length)}


def test_identity_clusters_chain_transitively(spark):
    # Invented spellings: a-b share two words, b-c share two words, a-c share one.
    names = spark.createDataFrame([("Ana Bea Quill",), ("Bea Quill Cruz",), ("Quill Cruz Dee",), ("Solo",),
                                   ("Ana Dee",)], "name string")
    got = {r.name: (r.cluster, r.cluster_size) for r in identity_clusters(names).collect()}
    chain = ("Ana Bea Quill", 3)
    assert got["Bea Quill Cruz"] == chain and got["Quill Cruz Dee"] == chain and got["Solo"] == ("Solo", 1)
    assert got["Ana Dee"] == ("Ana Dee", 1)


def test_forecast_equals_least_squares(spark, sf001):
    history = planning.monthly_cash_history(spark, sf001).collect()
    got = {(r.series, r.month): r.forecast for r in
           trend_forecast(spark.createDataFrame(history), horizon=3).collect()}
    for series in {r.series for r in history}:
        rows = sorted((r.month, float(r.cash)) for r in history if r.series == series)
        t = np.array([int(m[:4]) * 12 + int(m[5:]) - 1 for m, _ in rows], dtype=float)
        slope, intercept = np.polyfit(t, np.array([c for _, c in rows]), 1)
        for k in range(1, 4):
            idx = int(t.max()) + k
            month = f"{idx // 12:04d}-{idx % 12 + 1:02d}"
            assert abs(got[(series, month)] - (intercept + slope * idx)) <= 1e-6 * max(1.0, abs(intercept))


def test_forecast_beats_repeating_the_last_month(spark):
    # Invented series with a trend and some noise; the last three months are held out.
    cash = [1000.0 + 90 * i + 10 * ((i * 7) % 5 - 2) for i in range(21)]
    months = [f"{2024 + i // 12}-{i % 12 + 1:02d}" for i in range(21)]
    seen = spark.createDataFrame([("s", m, c) for m, c in zip(months[:18], cash[:18])], "series string, month string, cash double")
    got = {r.month: r.forecast for r in trend_forecast(seen, horizon=3).collect()}
    error = sum(abs(got[m] - c) for m, c in zip(months[18:], cash[18:]))
    assert error < sum(abs(cash[17] - c) for c in cash[18:]) / 2


def test_propensity_is_calibrated_on_held_out_claims(spark, data_root):
    """Held-out fold: mean score near the observed rate, Brier score no worse than the base rate."""
    prepared = prepared_claims(spark, os.path.join(data_root, "sf0.1"))
    examples = PR.labelled_examples(prepared).withColumn("_fold", F.abs(F.hash("rx_number")) % 5).cache()
    train = examples.filter(F.col("_fold") != 0)
    test = examples.filter(F.col("_fold") == 0).drop("priority", "message_key", "log_wac", "age_days")
    base_rate = train.agg(F.avg("label")).first()[0]
    scored = PR.score(PR.fit(train), test)
    m = scored.agg(F.avg("propensity").alias("p"), F.avg("label").alias("y"),
                   F.avg((F.col("propensity") - F.col("label")) ** 2).alias("brier"),
                   F.avg((F.lit(base_rate) - F.col("label")) ** 2).alias("base")).first()
    assert abs(m.p - m.y) < 0.02, (m.p, m.y)
    assert m.brier <= m.base * 1.005, (m.brier, m.base)


def test_propensity_scores_are_probabilities(spark, sf001):
    rows = planning.unfilled_fill_propensity(spark, sf001).collect()
    assert rows and all(0.0 <= r.propensity <= 1.0 for r in rows)
