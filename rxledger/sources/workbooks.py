"""Workbook ingestion: one named sheet from every landed ``.xlsx`` file, as one table.

Spark has no Excel source, so the files are read with the ``binaryFile``
source (one row per file, spread over tasks) and each task decodes its
workbooks with a small reader of the Office Open XML sheet format built on
the standard library (``zipfile`` and ``xml.etree``). Every cell comes out as
text; typing is left to the prepare jobs, as for every other feed.

Rows are emitted as ``(source_workbook, sheet_row, header, cells)`` and
widened with a map lookup per requested column, so the decoding step never
needs to know the sheet's columns.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import struct
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sheet name of the landed ledger workbooks, matched exactly.
LEDGER_SHEET = "340 B"
NO_SHEET = "no such sheet"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"

ROW_SCHEMA = "source_workbook string, sheet_row bigint, header array<string>, cells array<string>, fault string, sheets array<string>"

# What broken, cut-off, encrypted or foreign files raise while they are read.
_BROKEN = (zipfile.BadZipFile, zlib.error, struct.error, EOFError, OSError, RuntimeError, ET.ParseError, LookupError, StopIteration,
           TypeError, ValueError)

# Built-in number formats that show dates or times.
_DATE_FORMATS = {*range(14, 23), *range(45, 48)}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _tags(part: bytes, name: str) -> Iterator[ET.Element]:
    return ET.fromstring(part).iter(f"{{{_NS['m']}}}{name}")


def _date_styles(styles: bytes) -> set[str]:
    """Numbers of the cell styles that show a number as a date."""
    own = {f.get("numFmtId"): re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", f.get("formatCode", "")) for f in _tags(styles, "numFmt")}
    formats = [x.get("numFmtId", "0") for group in _tags(styles, "cellXfs") for x in group]
    return {str(i) for i, f in enumerate(formats) if int(f) in _DATE_FORMATS or re.search("[dmyh]", own.get(f, ""), re.I)}


def _shown_date(serial: str, start: dt.datetime) -> str:
    """A date serial as ``yyyy-MM-dd``, with the time when it has one; a number that is no date stays as it is."""
    try:
        moment = start + dt.timedelta(seconds=round(float(serial) * 86400))
    except OverflowError:
        return serial
    return moment.strftime("%Y-%m-%d" if moment.time() == dt.time() else "%Y-%m-%d %H:%M:%S")


def sheet_rows(content: bytes, sheet: str) -> list[tuple[int, list[str | None]]] | None:
    """``(row number, cell texts)`` of ``sheet`` in one workbook; None if the sheet is absent.

    Dates come out as ISO text, other numbers as stored, formulas as their stored result.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book, names = z.read("xl/workbook.xml"), z.namelist()
        rid = next((s.get(_REL_NS) for s in _tags(book, "sheet") if s.get("name") == sheet), None)
        if rid is None:
            return None
        start = dt.datetime(1899, 12, 30)
        if any(p.get("date1904") in ("1", "true") for p in _tags(book, "workbookPr")):
            start = dt.datetime(1904, 1, 1)
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(_PKG_REL) if r.get("Id") == rid)
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        shared = [_text(si) for si in _tags(z.read("xl/sharedStrings.xml"), "si")] if "xl/sharedStrings.xml" in names else []
        dates = _date_styles(z.read("xl/styles.xml")) if "xl/styles.xml" in names else set()
        out = []
        for row in _tags(z.read(path), "row"):
            cells: dict[int, str | None] = {}
            for c in row.iter(f"{{{_NS['m']}}}c"):
                kind, v = c.get("t", "n"), c.find("m:v", _NS)
                value = v.text if v is not None else None
                if kind == "inlineStr":
                    value = _text(c)
                elif kind == "s" and value:
                    value = shared[int(value)]
                elif kind == "b" and value:
                    value = "TRUE" if value == "1" else "FALSE"
                elif kind == "n" and value and c.get("s") in dates:
                    value = _shown_date(value, start)
                cells[_col_index(c.get("r"))] = value
            out.append((int(row.get("r")), [cells.get(i) for i in range(max(cells, default=-1) + 1)]))
        return out


def sheet_names(content: bytes) -> list[str]:
    """Names of a workbook's sheets in order; a part that can't be read raises, whatever it holds."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        if damaged := z.testzip():
            raise zipfile.BadZipFile(damaged)
        return [s.get("name") for s in _tags(z.read("xl/workbook.xml"), "sheet")]


def _workbook(name: str, content: bytes, sheet: str) -> list[tuple]:
    """Rows of one workbook in the form of ROW_SCHEMA, or one row that names its fault."""
    try:
        rows = sheet_rows(content, sheet)
        if rows is None:
            return [(name, None, None, None, NO_SHEET, sheet_names(content))]
    except _BROKEN as broken:
        return [(name, None, None, None, f"broken: {type(broken).__name__}", None)]
    places: dict[str, int] = {}
    for i, caption in enumerate(next((cells for number, cells in rows if number == 1), [])):
        if caption and snake(caption):
            places.setdefault(snake(caption), i)
    return [(name, number, list(places), [cells[i] if i < len(cells) else None for i in places.values()], None, None)
            for number, cells in rows if number > 1]


def _decode(sheet: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                rows = _workbook(os.path.basename(name), bytes(content), sheet)
                yield pd.DataFrame(rows, columns=["source_workbook", "sheet_row", "header", "cells", "fault", "sheets"]).astype({"sheet_row": "Int64"})
    return run


def snake(name: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def decode_workbooks(files: DataFrame, sheet: str, columns: list[str]) -> DataFrame:
    """Rows of ``sheet`` from workbooks given as (name, content), with file name and row number.

    Row 1 is the header; blank captions are skipped, and of repeated ones the
    first counts. ``columns`` names the wanted columns in snake case
    (``Number of Infusions`` is ``number_of_infusions``); a column a workbook
    lacks is null in its rows. A workbook that is broken or lacks the sheet has one
    row without a number, whose ``fault`` says why; in the latter case ``sheets`` names those it has.
    """
    rows = files.select("name", "content").mapInPandas(_decode(sheet), ROW_SCHEMA)
    keyed = rows.select("source_workbook", "sheet_row", "fault", "sheets", F.map_from_arrays("header", "cells").alias("_m"))
    return keyed.select("source_workbook", "sheet_row", *[F.col("_m")[c].alias(c) for c in columns], "fault", "sheets")


def ingest_workbooks(spark: SparkSession, folder: str, sheet: str, columns: list[str],
                     glob: str = "*.xlsx") -> DataFrame:
    """Rows of ``sheet`` from every sound workbook under ``folder`` (see :func:`decode_workbooks`)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    rows = decode_workbooks(files.withColumnRenamed("path", "name"), sheet, columns)
    return rows.filter(F.col("fault").isNull()).drop("fault", "sheets")
