"""Infusion ledger jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import infusions as I
from ..params import DEFAULTS
from ..sources.tables import read_table


def prepared_ledger(spark: SparkSession, base: str) -> DataFrame:
    return I.prepare_infusions(read_table(spark, base, "infusion_ledger"))


def _daily(spark: SparkSession, base: str) -> DataFrame:
    return I.daily_infusions(prepared_ledger(spark, base))


def _running(spark: SparkSession, base: str) -> DataFrame:
    return I.running_totals(_daily(spark, base), DEFAULTS.partner_rate)


def infusions_prepare(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows with a patient, dated and typed."""
    return prepared_ledger(spark, base).select(*I.LEDGER_COLUMNS)


def infusion_undated_rows(spark: SparkSession, base: str) -> DataFrame:
    return I.undated_rows(prepared_ledger(spark, base))


def daily_infusions(spark: SparkSession, base: str) -> DataFrame:
    return _daily(spark, base)


def infusion_running_totals(spark: SparkSession, base: str) -> DataFrame:
    return _running(spark, base)


def infusion_kpis(spark: SparkSession, base: str) -> DataFrame:
    return I.infusion_kpis(I.in_window(_daily(spark, base), DEFAULTS), DEFAULTS.infusion_estimate)


def infusion_projection(spark: SparkSession, base: str) -> DataFrame:
    return I.infusion_projection(I.in_window(_running(spark, base), DEFAULTS), DEFAULTS.infusion_estimate)


def infusion_monthly_cash(spark: SparkSession, base: str) -> DataFrame:
    return I.infusion_monthly_cash(I.in_window(_running(spark, base), DEFAULTS))
