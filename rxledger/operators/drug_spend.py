"""Public drug-spend extract: typed conversion with unit costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import MONEY

COUNT_COLUMNS = ("tot_clms", "tot_benes", "tot_drug_cst", "tot_30day_fills")


def unit_cost(num: str, den: str) -> Column:
    """``num / den`` as a double; null unless both are present and ``den`` > 0 (negatives too)."""
    return F.when(F.col(num).isNotNull() & (F.col(den) > 0), F.col(num).cast("double") / F.col(den).cast("double"))


def convert_drug_spend(raw: DataFrame) -> DataFrame:
    """Counts as decimals (non-numbers null) plus cost per claim and per beneficiary."""
    out = raw
    for c in COUNT_COLUMNS:
        if c in raw.columns:
            out = out.withColumn(c, F.col(c).try_cast(MONEY))
    return (out.withColumn("cost_per_claim", unit_cost("tot_drug_cst", "tot_clms"))
            .withColumn("cost_per_bene", unit_cost("tot_drug_cst", "tot_benes")))


def write_drug_spend(raw: DataFrame, path: str) -> int:
    """Write all converted columns as Parquet and count the rows from the written files.

    Counting the files (not the source) matters: a tolerant CSV read only
    validates the columns it projects.
    """
    convert_drug_spend(raw).write.mode("errorifexists").parquet(path)
    return raw.sparkSession.read.parquet(path).count()


def drug_spend_csv_to_parquet(spark, src: str, dst: str) -> int:
    """Landed drug-spend CSV to Parquet with unit costs; returns rows counted from the Parquet.

    Rows the CSV parser cannot read are skipped. Every column is written, so
    malformed rows are detected in full, and the count comes from the files.
    """
    raw = (spark.read.option("header", True).option("mode", "DROPMALFORMED").option("inferSchema", False).csv(src))
    raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
    if "spend_row_id" in raw.columns:
        raw = raw.withColumn("spend_row_id", F.col("spend_row_id").try_cast("bigint"))
    return write_drug_spend(raw, dst)
