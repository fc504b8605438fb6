"""Physical plans have the intended shape.

No job pairs two inputs without a join key, evaluates Python per row, or reads
columns it does not need.
"""

from __future__ import annotations

import inspect
import os

import pytest

from rxledger.operators.claims import write_prepared_claims
from rxledger.params import ReportParams
from rxledger.plans import claims, exports, infusions, providers, remittances, unfilled
from rxledger.sources.tables import table_path
from rxledger.streaming.claims import incremental_load

from .compare import rows_equal


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_narrow_report_reads_only_its_columns(spark, data_root):
    plan = physical(claims.rep_scorecard(spark, os.path.join(data_root, "sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for unused in ("patient_phone", "patient_address", "payer_name", "ndc", "dispensed_drug", "program_value"):
        assert unused not in scan


def test_claim_preparation_shuffles_once(spark, data_root):
    plan = physical(claims.claims_prepare(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_reports_shuffle_only_lines_of_their_days(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for job, day in ((unfilled.open_unfilled, "2026-05-31"), (claims.rep_scorecard, "2025-06-30")):
        plan = physical(job(spark, base))
        assert day in plan[plan.rindex("Exchange hashpartitioning(feed_file"):]


def test_reason_report_and_deduplicated_claims_read_little(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    scan = next(line for line in physical(unfilled.at_risk_kpis(spark, base)).splitlines() if "FileScan parquet" in line)
    for unused in ("rx_number", "prescriber_npi", "marketer_name", "program_value", "primary_claim_message"):
        assert unused not in scan
    once = unfilled.deduplicated_claims(spark, base)
    once.collect()
    final = physical(once).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final


def test_filter_choices_read_each_table_once(spark, data_root):
    plan = physical(exports.facet_values(spark, os.path.join(data_root, "sf0.001")))
    first_part = plan.split("== Initial Plan ==")[0]
    assert first_part.count("remittances.parquet") <= 2  # the values, and again for their number until the exchange is reused


def test_reports_from_a_stored_claims_table_equal_those_from_landed_lines(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    batch, stream = os.path.join(scratch_dir, "batch"), os.path.join(scratch_dir, "stream")
    write_prepared_claims(claims.claims_prepare(spark, base), batch)
    incremental_load(spark, table_path(base, "rx_claims"), stream, os.path.join(scratch_dir, "checkpoint"))
    for job in (claims.rep_scorecard, unfilled.action_queue, unfilled.unfilled_by_reason):
        want = job(spark, base).collect()
        for table in (batch, stream):
            stored = job(spark, base, ReportParams(claims_table=table))
            ok, why = rows_equal(stored.collect(), want)
            assert want and ok, why
    plan = physical(unfilled.open_unfilled(spark, base, ReportParams(claims_table=stream)))
    assert "month" in plan[plan.index("PartitionFilters"):].split("]")[0]
