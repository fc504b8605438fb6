"""Streaming jobs survive stops, replays, re-deliveries and out-of-order arrival.

The landed extract table is split into several files in a scratch landing
folder and fed to the streams in pieces, with a restart between pieces.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rxledger.operators import claims as C
from rxledger.operators import infusions as I
from rxledger.operators.unfilled import counted_by_reason
from rxledger.sources.tables import read_table, table_path
from rxledger.streaming import claims as SC
from rxledger.streaming import infusions as SI

from .compare import rows_equal


def land(table, folder: str, parts: list[tuple[int, int]], tag: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, (lo, hi) in enumerate(parts):
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"{tag}-{i:03d}.parquet"))


def drop_last_commit(checkpoint: str) -> None:
    """Forget that the last micro-batch finished, so the next start replays it."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


@pytest.fixture(scope="module")
def claims_table(data_root):
    return pq.read_table(table_path(os.path.join(data_root, "sf0.001"), "rx_claims"))


def test_incremental_load_resumes_and_ignores_redelivery(spark, claims_table, scratch_dir, data_root):
    landing, table, checkpoint = (os.path.join(scratch_dir, p) for p in ("landing", "table", "checkpoint"))
    n = claims_table.num_rows
    cut = n // 2
    land(claims_table, landing, [(0, cut // 2), (cut // 2, cut)], "a")
    SC.incremental_load(spark, landing, table, checkpoint, max_files_per_trigger=1)
    drop_last_commit(checkpoint)
    # The rest lands, plus a second delivery of the first half.
    land(claims_table, landing, [(cut, n), (0, cut)], "b")
    SC.incremental_load(spark, landing, table, checkpoint, max_files_per_trigger=1)
    got = SC.loaded_claims(spark, table).select(*SC.LOAD_COLUMNS).collect()
    want = C.prepare_claims(read_table(spark, os.path.join(data_root, "sf0.001"), "rx_claims")).select(
        *SC.LOAD_COLUMNS).collect()
    ok, why = rows_equal(got, want)
    assert ok, why


def test_incremental_load_without_a_valid_line_gives_an_empty_table(spark, claims_table, scratch_dir):
    landing, table, checkpoint = (os.path.join(scratch_dir, p) for p in ("landing", "table", "checkpoint"))
    undated = claims_table.slice(0, 5).drop_columns(["created_on"])
    land(undated, landing, [(0, 5)], "undated")
    SC.incremental_load(spark, landing, table, checkpoint)
    assert SC.loaded_claims(spark, table).count() == 0


def test_backlog_stream_keeps_latest_version_whatever_arrival_order(spark, claims_table, scratch_dir, data_root):
    landing, table, checkpoint = (os.path.join(scratch_dir, p) for p in ("landing", "table", "checkpoint"))
    ordered = claims_table.sort_by([("extracted_at", "descending")])
    n = ordered.num_rows
    land(ordered, landing, [(0, n // 3), (n // 3, 2 * n // 3)], "late-first")
    SC.unfilled_backlog_stream(spark, landing, table, checkpoint, max_files_per_trigger=1)
    land(ordered, landing, [(2 * n // 3, n)], "early-last")
    got = SC.unfilled_backlog_stream(spark, landing, table, checkpoint, max_files_per_trigger=1).collect()
    prepared = C.prepare_claims(read_table(spark, os.path.join(data_root, "sf0.001"), "rx_claims"))
    want = (C.claims_current_state(prepared).filter(F.col("paid") == 0).groupBy("claim_day")
            .agg(F.count(F.lit(1)), F.sum("wac_price").cast("decimal(38,4)")).collect())
    ok, why = rows_equal(got, want)
    assert ok, why


def test_monthly_cash_stream_counts_each_line_once(spark, claims_table, scratch_dir, data_root):
    landing, table, checkpoint = (os.path.join(scratch_dir, p) for p in ("landing", "table", "checkpoint"))
    n = claims_table.num_rows
    land(claims_table, landing, [(0, n // 2), (0, n // 2)], "twice")
    SC.monthly_cash_stream(spark, landing, table, checkpoint, max_files_per_trigger=1)
    drop_last_commit(checkpoint)
    land(claims_table, landing, [(n // 2, n)], "rest")
    got = SC.monthly_cash_stream(spark, landing, table, checkpoint, max_files_per_trigger=1).collect()
    prepared = C.prepare_claims(read_table(spark, os.path.join(data_root, "sf0.001"), "rx_claims"))
    want = (prepared.filter(F.col("inventory_type") == "340B").groupBy("month")
            .agg(F.sum("paid").cast("decimal(38,4)"), F.count(F.lit(1))).collect())
    ok, why = rows_equal(got, want)
    assert ok, why


def test_ledger_stream_with_late_rows_matches_batch(spark, scratch_dir, data_root):
    base = os.path.join(data_root, "sf0.01")
    ledger = pq.read_table(table_path(base, "infusion_ledger"))
    landing, table, checkpoint = (os.path.join(scratch_dir, p) for p in ("landing", "table", "checkpoint"))
    n = ledger.num_rows
    land(ledger, landing, [(n // 2, n)], "recent")
    SI.daily_totals_stream(spark, landing, table, checkpoint)
    land(ledger, landing, [(0, n // 2)], "older")
    got = SI.daily_totals_stream(spark, landing, table, checkpoint).collect()
    want = I.running_totals(I.daily_infusions(I.prepare_infusions(read_table(spark, base, "infusion_ledger"))))
    ok, why = rows_equal(got, want.collect())
    assert ok, why


def test_current_state_upserts_are_idempotent(spark, data_root, scratch_dir):
    from rxledger.plans import current_state as CS

    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "rx_claims")
    first = raw.filter(F.col("feed_file") < "rx_extract_s001")
    rest = raw.filter(F.col("feed_file") >= "rx_extract_s001")
    root = "file://" + os.path.join(scratch_dir, "current")
    for part in (rest, first, rest, first):
        CS.apply_extract(spark, root, part)
    got = CS.current_claims(spark, root).collect()
    want = C.claims_current_state(C.prepare_claims(raw)).collect()
    ok, why = rows_equal(got, want)
    assert ok, why


def test_unfilled_by_reason_counts_the_next_script_once_one_is_paid(spark, claims_table, scratch_dir, data_root):
    landing, table, checkpoint = (os.path.join(scratch_dir, p) for p in ("reasons", "reasons-table", "reasons-checkpoint"))
    n = claims_table.num_rows
    land(claims_table, landing, [(n // 2, n), (0, n // 4)], "late-first")
    SC.unfilled_by_reason_stream(spark, landing, table, checkpoint, max_files_per_trigger=1)
    drop_last_commit(checkpoint)
    land(claims_table, landing, [(0, n // 3), (n // 4, n // 2)], "rest")
    got = SC.unfilled_by_reason_stream(spark, landing, table, checkpoint, max_files_per_trigger=1).collect()
    prepared = C.prepare_claims(read_table(spark, os.path.join(data_root, "sf0.001"), "rx_claims"))
    current = C.claims_current_state(prepared, ("patient_full_name", "wac_value", "month"))
    ok, why = rows_equal(got, counted_by_reason(current).collect())
    assert ok, why


def test_only_open_claims_keep_their_details_in_the_log(spark, claims_table, scratch_dir):
    landing, table, checkpoint = (os.path.join(scratch_dir, p) for p in ("made-up", "made-up-table", "made-up-checkpoint"))

    def deliver(day: int, *lines: tuple) -> list[tuple]:
        # Made-up claim lines: number, patient, priority, paid, value.
        rows = [{"feed_file": f"day{day}", "feed_row": i, "extracted_at": dt.datetime(2026, 6, day), "created_on": "2026-05-04", "rx_number": rx,
                 "patient_full_name": patient, "rx_priority": priority, "total_price_paid": paid, "wac_value": value} for i, (rx, patient, priority, paid, value) in enumerate(lines)]
        land(pa.Table.from_pylist(rows + rows[:1], schema=claims_table.schema), landing, [(0, len(rows) + 1)], f"day{day}")
        found = SC.unfilled_by_reason_stream(spark, landing, table, checkpoint).collect()
        return [(r.priority, r.month, r.scripts, int(r.wac)) for r in found]

    first = deliver(2, ("1", "Ana", "New", "0", "10"), ("2", "Ana", "Late", "0", "7"), ("3", None, None, "0", None), ("4", "Bo", "New", "5", "3"), (None, "Cy", "New", "0", "9"))
    assert first == [("New", "2026-05", 1, 10), ("Unknown", "2026-05", 1, 0)]
    assert deliver(3, ("1", "Ana", "New", "8", "10"), ("4", "Bo", "New", "0", "3")) == [("Late", "2026-05", 1, 7), ("New", "2026-05", 1, 3), ("Unknown", "2026-05", 1, 0)]
    assert deliver(1, ("1", "Ana", "New", "0", "10"), ("2", "Ana", "Late", "-4", "7")) == [("Late", "2026-05", 1, 7), ("New", "2026-05", 1, 3), ("Unknown", "2026-05", 1, 0)]
    logged = spark.read.parquet(table)
    assert logged.where("paid = 0 and script is null").count() == 0 < logged.where("paid <> 0").count() == logged.where("paid <> 0 and script is null").count()
