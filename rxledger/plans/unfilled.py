"""Unfilled-script jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import claims as C
from ..operators import unfilled as U
from ..params import DEFAULTS, ReportParams
from ..sources.tables import read_table
from .claims import prepared_claims

OPEN_COLUMNS = ["feed_file", "feed_row", "claim_date", "days_open", "rx_number", "patient_full_name", "drug",
                "prescriber_full_name", "npi", "rep", "priority", "primary_claim_message", "wac_price", "wac_value"]


def _open(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return U.open_unfilled(prepared_claims(spark, base, params, since=params.recovery_cutoff), params)


def _triaged(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return U.triage_unfilled(_open(spark, base, params), read_table(spark, base, "priority_rules"))


def _kept(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return U.reason_rows(prepared_claims(spark, base, params), params)


def open_unfilled(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """Unpaid scripts of the last 30 days up to the as-of date, with days open."""
    return _open(spark, base, params).select(*OPEN_COLUMNS)


def triage_unfilled(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """Open unpaid scripts with their triage bucket."""
    return _triaged(spark, base, params).select("feed_file", "feed_row", "claim_date", "days_open", "rx_number",
                                                "priority", "bucket", "wac_price")


def action_queue(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return U.action_queue(_triaged(spark, base, params))


def unfilled_kpis(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return U.unfilled_kpis(_triaged(spark, base, params))


def unfilled_kpis_approx(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return U.unfilled_kpis(_triaged(spark, base, params), approx=True)


def network_rejections(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return U.network_rejections(_open(spark, base, params))


def bucket_summary(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return U.bucket_summary(_triaged(spark, base, params))


def priority_breakdown(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return U.priority_breakdown(_triaged(spark, base, params))


def unfilled_detail(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return U.unfilled_detail(_triaged(spark, base, params))


def dedup_unfilled(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return U.dedup_unfilled(prepared_claims(spark, base, params), columns=[
        "feed_file", "feed_row", "patient_full_name", "drug", "month", "claim_date", "rx_priority", "wac_value"])


def deduplicated_claims(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    # With equal columns on both sides, paid and unpaid claims come from one scan.
    return U.deduplicated_claims(prepared_claims(spark, base, params).select(
        "feed_file", "feed_row", "claim_date", "month", "patient_full_name", "drug", "paid", "wac_value",
        "program_cost"))


def unfilled_by_reason(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return U.unfilled_by_reason(_kept(spark, base, params))


def at_risk_kpis(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return U.at_risk_kpis(_kept(spark, base, params))


def reason_shares(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return U.reason_shares(_kept(spark, base, params), 5)


def top_unfilled_reasons(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return U.top_unfilled_reasons(_kept(spark, base, params), 15)


def reason_month_matrix(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return U.reason_month_matrix(prepared_claims(spark, base, params))


def rejection_trend(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return U.rejection_trend(prepared_claims(spark, base, params))


def console_monthly_summary(spark: SparkSession, base: str) -> DataFrame:
    """The console report's monthly summary over strict ``MM-dd-yyyy`` lines."""
    return U.console_monthly_summary(C.strict_claim_lines(read_table(spark, base, "rx_claims")))


def console_unfilled_by_reason(spark: SparkSession, base: str) -> DataFrame:
    return U.console_unfilled_by_reason(C.strict_claim_lines(read_table(spark, base, "rx_claims")))


def console_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Lines the console report rejects, with file and row."""
    return (C.strict_claim_lines(read_table(spark, base, "rx_claims"))
            .filter(F.col("claim_date").isNull()).select("feed_file", "feed_row", "created_on"))
