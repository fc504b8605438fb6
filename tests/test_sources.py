"""Readers and writers, checked by writing and reading back in a fresh folder.

All rows are invented for the tests.
"""

from __future__ import annotations

import json
import os
from rxledger.operators import claims as C
from rxledger.plans import exports


def test_claims_export_has_no_identifier_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    from rxledger.plans.claims import claims_export_deidentified

    export = claims_export_deidentified(spark, base)
    banned = {"patient_full_name", "patient_phone", "patient_email", "patient_address", "mrn"}
    assert not banned & set(export.columns)
    assert export.columns[0] == "date_range"
    assert {r.date_range for r in export.select("date_range").distinct().collect()} == {
        "Date Range: 2025-06-30 to 2026-06-30"}


def test_claims_export_is_a_headered_csv_folder(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "claims_csv")
    exports.write_claims_export(spark, os.path.join(data_root, "sf0.001"), out)
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(out)
    assert back.count() > 0 and not [c for c in back.columns if c.startswith("patient_") or c == "mrn"]


def test_prepared_months_keep_lines_of_earlier_loads(spark, data_root, scratch_dir):
    from rxledger.operators import claims as C
    from rxledger.sources.tables import read_table

    prepared = C.prepare_claims(read_table(spark, os.path.join(data_root, "sf0.001"), "rx_claims"))
    out = os.path.join(scratch_dir, "prepared")
    for half in ("feed_row % 2 = 0", "feed_row % 2 = 1", "feed_row % 2 = 0"):
        C.write_prepared_claims(prepared.where(half), out)
    assert spark.read.parquet(out).count() == prepared.count()


def test_console_report_is_fixed_width(spark, data_root, scratch_dir):
    from rxledger.plans import maintenance

    path = os.path.join(scratch_dir, "console")
    n = maintenance.write_console_report(spark, os.path.join(data_root, "sf0.001"), path)
    lines = [r.value for r in spark.read.text(os.path.join(path, "summary")).collect()]
    assert n == len(lines) and len({len(x) for x in lines}) == 1 and "TOTAL" in lines[-1]
