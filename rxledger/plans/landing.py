"""Loading landed files into the prepared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import claims as C
from ..operators import infusions as I
from ..session import scratch_path, written
from ..sources.landed import claim_file_lines, ledger_workbook_rows
from ..sources.tables import read_table
from ..sources.workbooks import NO_SHEET

CLAIM_COLUMNS = [c for c in C.PREPARED_COLUMNS if c not in ("feed_file", "feed_row", "prescriber_city", "prescriber_state", "potential_raw")]
LEDGER_KEY = ["source_workbook", "sheet_row"]


def load_claim_files(files: DataFrame, table: str) -> DataFrame:
    """Add the claims of landed CSV files to the prepared claims table at ``table``.

    Loading a file again adds nothing. Returns the records left out per file and reason.
    """
    lines = written(claim_file_lines(files), "claim_file_lines")
    C.write_prepared_claims(C.prepare_claims(lines), table)
    return C.quarantine_claims(lines).groupBy("feed_file", "reason").agg(F.count(F.lit(1)).alias("records")).orderBy("feed_file", "reason")


def claims_files_load(spark: SparkSession, base: str) -> DataFrame:
    """The landed claims CSV files as typed claim rows, written to a new prepared table and read back."""
    table = scratch_path(spark, "claims_from_files")
    load_claim_files(read_table(spark, base, "landed_files"), table)
    names = {"feed_file": "file_name", "feed_row": "file_row"}
    return spark.read.parquet(table).withColumn("month", F.date_format("claim_date", "yyyy-MM")).withColumnsRenamed(names).select(*names.values(), *CLAIM_COLUMNS)


def load_ledger_workbooks(files: DataFrame, table: str) -> DataFrame:
    """Write the ledger rows of landed workbooks to ``table``; returns the workbooks that gave none, with the reason.

    Rows are stored by workbook, so loading a workbook again replaces its rows.
    """
    rows = written(ledger_workbook_rows(files), "ledger_workbook_rows")
    ledger = I.prepare_infusions(rows.filter(F.col("fault").isNull())).select(*I.LEDGER_COLUMNS)
    (ledger.repartition("source_workbook").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_workbook").parquet(table))
    return rows.filter(F.col("fault").isNotNull()).select("source_workbook", "fault").orderBy("source_workbook")


def ledger_workbooks_load(spark: SparkSession, base: str) -> DataFrame:
    """The ledger sheets of the landed workbooks as typed rows, written to a new prepared table and read back."""
    table = scratch_path(spark, "ledger_from_workbooks")
    load_ledger_workbooks(read_table(spark, base, "landed_files"), table)
    stored = "sheet_row bigint, patient string, service_day date, paid decimal(18,4), partner_paid decimal(18,4), infusions decimal(18,4), source_workbook string"
    return spark.read.schema(stored).parquet(table).select(F.col("source_workbook").alias("file_name"), *I.LEDGER_COLUMNS[1:])


def unreadable_workbooks(files: DataFrame) -> DataFrame:
    """Landed workbooks whose ledger can't be read, newest first: broken ones, and sound ones without the ledger sheet.

    The latter list the sheets they have. Every workbook is read to its end, by the
    reader that loads the ledger, so a workbook is either loaded or listed here.
    """
    faults = ledger_workbook_rows(files).where("fault is not null").select(
        F.col("source_workbook").alias("file_name"), F.when(F.col("fault") == NO_SHEET, "no_ledger_sheet").otherwise("broken").alias("reason"), "sheets")
    return files.select("file_name", "landed_at").join(faults, "file_name").select("file_name", "landed_at", "reason", "sheets").orderBy(
        F.desc("landed_at"), "file_name")


def workbook_faults(spark: SparkSession, base: str) -> DataFrame:
    """Landed workbooks to ask the sender for again."""
    return unreadable_workbooks(read_table(spark, base, "landed_files"))
