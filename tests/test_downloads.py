"""Files that users download or hand in: reports as CSV, the masked tracker, the roster and the registry cache."""

from __future__ import annotations

import os
from decimal import Decimal
from rxledger.operators import providers as P
from rxledger.operators import unfilled as U
from rxledger.plans import claims, unfilled

# Invented texts that a careless CSV file changes.
TEXTS = ['a,b', 'say "no"', 'two\nlines', 'old\r\nlines', 'lone\rreturn', '  edges\t', '', None, '\\', '"', "a\\\"b"]


def test_reason_sheet_computes_the_breakdown_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    cells = [("Late", "2026-05", 1, Decimal(5), 1, Decimal(5)), (None, None, 2, None, 2, None)]
    schema = "priority string, month string, scripts bigint, wac decimal(38,4), total_scripts bigint, total_wac decimal(38,4)"
    rows = U.reason_sheet(spark.createDataFrame(cells, schema).mapInArrow(counted, schema).where("month is not null")).collect()
    assert [tuple(r) for r in rows] == [("Late", 1, Decimal(5), 1, Decimal(5))] and read.value == len(cells)


def test_roster_gaps(spark):
    roster = spark.createDataFrame([("Ann B", "1"), ("ANN B", "1"), ("Cy D", None), ("Ed F", None), (" ed f ", "2"), ("ann c", None), ("Ann C", None)],
                                   "doctor_name string, npi string")
    registry = spark.createDataFrame([("1",)], "npi string")
    lines = spark.createDataFrame([("1", "r", Decimal(5), "x"), ("3", "r", Decimal(2), "z"), ("3", None, Decimal(1), "y"), (None, "r", Decimal(9), "n"),
                                   ("2", "r", Decimal(4), None), ("4", "r", Decimal(0), None)], "npi string, rx_number string, paid decimal(18,4), prescriber_full_name string")
    got = [(r.gap, r.npi, r.doctor_name, r.scripts, int(r.revenue)) for r in P.roster_gaps(roster, registry, lines).collect()]
    assert got == [("not_in_registry", "2", " ed f ", 1, 4), ("not_on_roster", "3", "y", 1, 3), ("no_npi", None, "Ann C", 0, 0), ("no_npi", None, "Cy D", 0, 0),
                   ("not_on_roster", "4", None, 1, 0)]
