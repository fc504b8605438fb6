"""Landed claims CSV files and ledger workbooks, kept as whole files in a table, as rows of the raw feeds.

Headers and columns drift between files, so each file is decoded by its own
header. Typing is left to the prepare jobs, as for every other feed.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .workbooks import LEDGER_SHEET, decode_workbooks

# Landed claim columns and the headers they have in the files.
CLAIM_HEADERS = {
    "created_on": "Created On", "rx_number": "Rx Number", "patient_full_name": "Patient Full Name",
    "dispensed_drug": "Dispensed Drug", "prescriber_full_name": "Prescriber Full Name", "prescriber_npi": "Prescriber NPI",
    "prescriber_zip_code": "Prescriber Zip Code", "prescriber_city": "Prescriber City", "prescriber_state": "Prescriber State",
    "total_price_paid": "Total Price Paid", "wac_price": "WAC Price", "wac_value": "WAC Value", "program_value": "340B Value",
    "infusions": "Infusions", "rx_priority": "Rx Priority", "primary_claim_message": "Primary Claim Message",
}
LEDGER_COLUMNS = ["patient", "service_date", "paid_date", "reimbursement", "number_of_infusions", "sprx_paid"]
ROWS_AT_ONCE = 10_000


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records of CSV files, each with its number and the headers of its file."""
    csv.field_size_limit(1 << 30)
    for batch in batches:
        for name, landed_at, content in batch.itertuples(index=False):
            lines = filter(None, csv.reader(io.StringIO(bytes(content).decode("utf-8-sig", "replace"), newline="")))
            places: dict[str, int] = {}
            for i, caption in enumerate(next(lines, [])):
                places.setdefault(" ".join(caption.split()), i)
            numbered = enumerate(lines, 1)
            while rows := list(islice(numbered, ROWS_AT_ONCE)):
                cells = [[row[i] or None if i < len(row) else None for i in places.values()] for _, row in rows]
                yield pd.DataFrame({"feed_file": name, "feed_row": [n for n, _ in rows], "extracted_at": landed_at,
                                    "headers": [list(places)] * len(rows), "cells": cells})


def claim_file_lines(files: DataFrame) -> DataFrame:
    """Every record of the landed ``.csv`` files as a raw claim line.

    The rep is the marketer where the file has that column, else the business
    developer. Stock is told by the first header that speaks of inventory or 340;
    a file without one holds program stock only.
    """
    schema = "feed_file string, feed_row bigint, extracted_at timestamp_ntz, headers array<string>, cells array<string>"
    found = files.filter(F.col("file_name").endswith(".csv")).select("file_name", "landed_at", "content").mapInPandas(_records, schema)
    lines = found.withColumn("record", F.map_from_arrays("headers", "cells"))

    def cell(header: str | Column) -> Column:
        return F.col("record")[header]

    stock = F.get(F.filter("headers", lambda h: F.lower(h).rlike("inventory|340") & (h != "340B Value")), 0)
    marketer = F.array_contains("headers", "Marketer Name")
    return lines.select(
        "feed_file", "feed_row", "extracted_at", *[cell(header).alias(name) for name, header in CLAIM_HEADERS.items()],
        cell("Marketer Name").alias("marketer_name"), F.when(~marketer, cell("Biz Dev Name")).alias("biz_dev_name"),
        F.when(stock.isNull(), "340B").otherwise(cell(stock)).alias("inventory_group"))


def ledger_workbook_rows(files: DataFrame) -> DataFrame:
    """Every ledger row of the landed ``.xlsx`` files as a raw ledger row, and one row with a ``fault`` per unusable workbook."""
    books = files.filter(F.col("file_name").endswith(".xlsx")).withColumnRenamed("file_name", "name")
    rows = decode_workbooks(books, LEDGER_SHEET, LEDGER_COLUMNS)
    blank = F.when(F.col("patient") != "", F.col("patient"))
    day = F.coalesce(*[F.try_to_date(F.trim("paid_date"), f) for f in ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy")])
    return rows.withColumn("patient", blank).withColumn("paid_date", day.cast("timestamp_ntz"))
