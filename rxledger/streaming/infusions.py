"""Streaming infusion ledger: daily totals kept current as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import infusions as I
from ..operators.common import TOTAL
from ..sources.tables import RAW_LEDGER
from .changelog import ChangeLog, source_path
from .claims import _run


def daily_totals_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, rate: float = 0.30) -> DataFrame:
    """Running cash over all ledger history, maintained from a stream of ledger rows.

    Daily sums are streaming state updated per batch (a late row for an old
    day updates that day); running totals depend on every earlier day, so
    they are computed on read from the current daily table, one row per day.
    """
    reader = spark.readStream.schema(RAW_LEDGER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = I.prepare_infusions(reader.parquet(source_path(source))).filter(F.col("service_day").isNotNull())
    daily = rows.groupBy("service_day").agg(
        F.sum("paid").cast(TOTAL).alias("paid"), F.sum("partner_paid").cast(TOTAL).alias("partner_paid"),
        F.sum("infusions").cast(TOTAL).alias("infusions"))
    log = ChangeLog(table, ["service_day"])
    _run(daily.writeStream.outputMode("update"), checkpoint, lambda df, bid: log.write(df, bid))
    return I.running_totals(log.current(spark, daily.schema), rate)
