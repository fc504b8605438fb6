"""Landed CSV files and workbooks reach reports with the totals computed by hand."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from rxledger.operators import claims as C
from rxledger.operators import revenue as R
from rxledger.plans import landing, refresh
from rxledger.sources.tables import LANDED_FILES

# Invented extracts: padded headers, a byte-order mark, a message over two lines, a bad date and an absent stock column.
FIRST = ('﻿ Created  On ,Rx Number,Marketer Name,Biz Dev Name,Total Price Paid,WAC Price,Inventory Group,340B Value,Primary Claim Message\r\n'
         '05-01-2026,1,Ann,Bob,"$1,000.50",9,340b,$10,"too ""soon"",\r\nsee plan"\r\n'
         '5/2/2026,2,,Bob,0,20,RX,,\r\n'
         '13-45-2025,3,Ann,,5,5,RX,,\r\n')
SECOND = "Rx Number,Created On,Biz Dev Name,Total Price Paid\n4,2026-05-03,Bob,7\n"


def files(spark, *named):
    return spark.createDataFrame([(name, dt.datetime(2026, 5, 4), content) for name, content in named], LANDED_FILES)


def test_claim_files_reach_the_scorecard(spark, scratch_dir):
    landed = files(spark, ("one.csv", FIRST.encode()), ("two.csv", SECOND.encode()), ("empty.csv", b""), ("three.xlsx", b"x"))
    table = f"{scratch_dir}/claims"
    for _ in range(2):
        dropped = landing.load_claim_files(landed, table).collect()
    assert [tuple(r) for r in dropped] == [("one.csv", "bad_date", 1)]
    stored = spark.read.parquet(table)
    got = {r.rx_number: (r.rep, r.inventory_type, float(r.program_cost), r.primary_claim_message) for r in stored.collect()}
    assert got == {"1": ("Ann", "340B", 10.0, 'too "soon",\r\nsee plan'), "2": ("Unknown", "Rx", 0.0, None), "4": ("Bob", "340B", 0.0, None)}
    card = R.rep_scorecard(C.claims_in_window(stored)).collect()
    assert [(r.rep, r.scripts, float(r.revenue)) for r in card] == [("Ann", 1, 1000.5), ("Bob", 1, 7.0), ("Unknown", 1, 0.0)]


def workbook(sheet: str) -> bytes:
    """An invented workbook with a date cell, a formula, blank and repeated headers and a row wider than the header."""
    main, rel = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def text(place: str, value: str) -> str:
        return f'<c r="{place}" t="inlineStr"><is><t>{value}</t></is></c>'

    head = text("A1", " Patient ") + text("B1", "Service Date") + text("C1", "") + text("D1", "Reimbursement") + text("E1", "Reimbursement") + text("F1", "")
    rows = (f'<row r="1">{head}</row><row r="3">{text("A3", "A.B.")}<c r="B3" s="1"><v>46143</v></c><c r="D3"><v>12.5</v></c><c r="E3"><v>99</v></c>{text("H3", "note")}</row>'
            f'<row r="4">{text("B4", "Total")}<c r="D4"><f>SUM(D3)</f><v>12.5</v></c></row>')
    parts = {"xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="{sheet}" sheetId="1" r:id="r1"/></sheets></workbook>',
             "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>',
             "xl/styles.xml": f'<styleSheet xmlns="{main}"><numFmts><numFmt numFmtId="170" formatCode="m/d/yy"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>',
             "xl/worksheets/s.xml": f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>'}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, content in parts.items():
            z.writestr(name, content)
    return out.getvalue()


def test_workbooks_become_dated_ledger_rows(spark, scratch_dir):
    good = workbook("340 B")
    landed = files(spark, ("good.xlsx", good), ("cut.xlsx", good[:200]), ("other.xlsx", workbook("Notes")))
    for _ in range(2):
        faults = landing.load_ledger_workbooks(landed, f"{scratch_dir}/ledger").collect()
    assert [tuple(r) for r in faults] == [("cut.xlsx", "broken: BadZipFile"), ("other.xlsx", "no such sheet")]
    rows = spark.read.parquet(f"{scratch_dir}/ledger").collect()
    assert [(r.source_workbook, r.sheet_row, r.patient, r.service_day, float(r.paid)) for r in rows] == [("good.xlsx", 3, "A.B.", dt.date(2026, 5, 1), 12.5)]


def test_unreadable_workbooks_are_listed_with_their_sheets(spark):
    good, other = workbook("340 B"), workbook("340 B old")
    damaged = other.replace(b"<xf numFmtId=", b"<xf numFmtIe=")  # its checksum no longer fits
    landed = files(spark, ("good.xlsx", good), ("other.xlsx", other), ("damaged.xlsx", damaged), ("cut.xlsx", good[:-40]), ("empty.xlsx", b""),
                   ("text.xlsx", b"a,b\n1,2\n"), ("other.csv", b"x"))
    got = [(r.file_name, r.reason, r.sheets) for r in landing.unreadable_workbooks(landed).collect()]
    assert got == [("cut.xlsx", "broken", None), ("damaged.xlsx", "broken", None), ("empty.xlsx", "broken", None),
                   ("other.xlsx", "no_ledger_sheet", ["340 B old"]), ("text.xlsx", "broken", None)]


def test_nightly_run_repeats(spark, odd, scratch_dir):
    first, second = (sorted(map(tuple, refresh.refresh(spark, odd, f"{scratch_dir}/{run}").collect()), key=str) for run in "ab")
    assert first == second and len(first) == 12
