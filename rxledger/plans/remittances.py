"""Partner remittance and onboarding tracker jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import access as A
from ..operators import remittances as M
from ..operators import tracker as T
from ..sources.tables import read_table


def prepared_remittances(spark: SparkSession, base: str) -> DataFrame:
    return M.prepare_remittances(read_table(spark, base, "remittances"))


def masked_tracker(spark: SparkSession, base: str) -> DataFrame:
    return A.deidentify_tracker(read_table(spark, base, "onboarding_tracker"))


def prepared_tracker(spark: SparkSession, base: str) -> DataFrame:
    return T.prepare_tracker(masked_tracker(spark, base))


def _summary(spark: SparkSession, base: str) -> DataFrame:
    return M.remittance_summary(prepared_remittances(spark, base))


def remittances_prepare(spark: SparkSession, base: str) -> DataFrame:
    """Remittance rows typed, with canonical doctor names and recomputed revenue."""
    return prepared_remittances(spark, base)


def remittance_summary(spark: SparkSession, base: str) -> DataFrame:
    return _summary(spark, base)


def remittance_kpis(spark: SparkSession, base: str) -> DataFrame:
    return M.remittance_kpis(_summary(spark, base))


def remittance_pivot(spark: SparkSession, base: str) -> DataFrame:
    return M.remittance_pivot(_summary(spark, base))


def remittance_by_prescriber(spark: SparkSession, base: str) -> DataFrame:
    return M.remittance_by_prescriber(_summary(spark, base))


def remittance_detail(spark: SparkSession, base: str) -> DataFrame:
    return M.remittance_detail(prepared_remittances(spark, base))


def remittance_profit_variance(spark: SparkSession, base: str) -> DataFrame:
    return M.remittance_profit_variance(prepared_remittances(spark, base))


def tracker_deidentify(spark: SparkSession, base: str) -> DataFrame:
    """The tracker masked for sharing: initials, no phone, birth date or name."""
    return masked_tracker(spark, base)


def tracker_prepare(spark: SparkSession, base: str) -> DataFrame:
    return prepared_tracker(spark, base).select(*T.PREPARED_COLUMNS)


def tracker_search(spark: SparkSession, base: str) -> DataFrame:
    """Tracker rows of any status whose initials, medication or notes match ``pa``."""
    return T.search_tracker(prepared_tracker(spark, base), "All", "pa")
