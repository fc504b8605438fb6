"""Streaming jobs run to completion over the landed tables.

Each call streams the landed file through a fresh table and checkpoint
folder under the session's shared checkpoint root, then returns the job's
current result read back from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from ..sources.tables import table_path
from ..streaming import claims as SC
from ..streaming import infusions as SI


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    return SC.run_folder(scratch_path(spark, "streams"), name)


def claims_incremental_load(spark: SparkSession, base: str) -> DataFrame:
    """Prepared claims built by the incremental stream loader."""
    table, checkpoint = _folders(spark, "claims_load")
    SC.incremental_load(spark, table_path(base, "rx_claims"), table, checkpoint)
    return SC.loaded_claims(spark, table).select(*SC.LOAD_COLUMNS)


def stream_monthly_cash(spark: SparkSession, base: str) -> DataFrame:
    table, checkpoint = _folders(spark, "monthly_cash")
    return SC.monthly_cash_stream(spark, table_path(base, "rx_claims"), table, checkpoint)


def stream_unfilled_backlog(spark: SparkSession, base: str) -> DataFrame:
    table, checkpoint = _folders(spark, "unfilled_backlog")
    return SC.unfilled_backlog_stream(spark, table_path(base, "rx_claims"), table, checkpoint)


def stream_unfilled_by_reason(spark: SparkSession, base: str) -> DataFrame:
    table, checkpoint = _folders(spark, "unfilled_by_reason")
    return SC.unfilled_by_reason_stream(spark, table_path(base, "rx_claims"), table, checkpoint)


def stream_network_rejections(spark: SparkSession, base: str) -> DataFrame:
    table, checkpoint = _folders(spark, "network_rejections")
    return SC.network_rejections_stream(spark, table_path(base, "rx_claims"), table, checkpoint)


def stream_infusion_running_cash(spark: SparkSession, base: str) -> DataFrame:
    table, checkpoint = _folders(spark, "infusion_running_cash")
    return SI.daily_totals_stream(spark, table_path(base, "infusion_ledger"), table, checkpoint)
