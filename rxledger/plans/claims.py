"""Claim jobs over a folder of landed tables.

Each function takes a session and the folder holding the landed tables and
returns a lazy DataFrame; nothing is collected. Reports read the
prepared claims table that their parameters name, or prepare the landed extract
lines of the days they cover.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import claims as C
from ..operators import revenue as R
from ..params import DEFAULTS, ReportParams
from ..sources.tables import read_table

WINDOW_COLUMNS = [c for c in C.PREPARED_COLUMNS if c != "extracted_at"] + ["recoverable", "lost"]


def prepared_claims(spark: SparkSession, base: str, params: ReportParams = DEFAULTS, since: dt.date | None = None,
                    until: dt.date | None = None) -> DataFrame:
    """Prepared claims, from ``since`` to midnight of ``until`` where given.

    They come from the table that ``params`` names, or else from the landed
    extract lines in ``base``.
    """
    first = max(params.floor, since or params.floor)
    if params.claims_table:
        return C.stored_claims(spark, params.claims_table, first, until)
    return C.prepare_claims(read_table(spark, base, "rx_claims"), first, until=until)


def windowed_claims(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """Prepared claims cut to the reporting window, with recoverable and lost value."""
    prepared = prepared_claims(spark, base, params, params.window.start, params.window.end)
    return C.claims_in_window(prepared, params).select(*WINDOW_COLUMNS)


def claims_prepare(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """Every distinct extract line on or after the history floor, typed and cleaned."""
    return C.prepare_claims(read_table(spark, base, "rx_claims"), params.floor)


def claims_quarantine(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """Extract lines the prepare job rejects, with reason ``bad_date`` or ``before_floor``."""
    return C.quarantine_claims(read_table(spark, base, "rx_claims"), params.floor)


def claims_current_state(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """One current row per claim: the latest extracted version wins."""
    return C.claims_current_state(prepared_claims(spark, base, params))


def claims_in_window(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """Prepared claims in the default 12-month window with unfilled value aged."""
    return windowed_claims(spark, base, params)


def claim_date_bounds(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """Earliest and latest prepared claim dates and the default custom window start."""
    return C.claim_date_bounds(prepared_claims(spark, base, params))


def extract_delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per extract file: lines, deliveries and late lines."""
    return C.extract_delivery_audit(read_table(spark, base, "rx_claims"))


def rep_scorecard(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """Per-rep scripts, fill rate, revenue and recoverable value in the window."""
    return R.rep_scorecard(windowed_claims(spark, base, params))


def revenue_kpis(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """Headline revenue figures of the window."""
    return R.revenue_kpis(windowed_claims(spark, base, params), params)


def revenue_by_rep(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return R.revenue_by_rep(windowed_claims(spark, base, params))


def revenue_by_drug(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return R.revenue_by_drug(windowed_claims(spark, base, params), 20)


def revenue_by_prescriber(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return R.revenue_by_prescriber(windowed_claims(spark, base, params), 20)


def monthly_program_cash(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return R.monthly_program_cash(windowed_claims(spark, base, params))


def cumulative_revenue(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return R.cumulative_revenue(windowed_claims(spark, base, params))


def revenue_by_credited_rep(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return R.revenue_by_credited_rep(windowed_claims(spark, base, params), read_table(spark, base, "credit_overrides"))


def monthly_financials(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return R.monthly_financials(windowed_claims(spark, base, params))


def financial_kpis(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return R.financial_kpis(windowed_claims(spark, base, params))


def claims_export_deidentified(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """Windowed claims without patient identifiers, labelled with the window, newest first."""
    return R.claims_export(windowed_claims(spark, base, params), params)


def prepare_drop_counts(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """One row: distinct extract lines, lines kept, and lines dropped for a bad or early date."""
    return C.prepare_counts(read_table(spark, base, "rx_claims"), params.floor)
