"""Jobs that follow claims over time and list what to act on, over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import claims as C
from ..operators import drug_spend as D
from ..operators import history as H
from ..operators import outreach as O
from ..operators import revenue as R
from ..params import DEFAULTS, ReportParams
from ..session import scratch_path
from ..sources.tables import read_table
from .claims import prepared_claims, windowed_claims
from .current_state import apply_to_history, latest
from .providers import prepared_roster


def claims_current_state_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each claim with the time it was valid, written as a history table and read back."""
    root = scratch_path(spark, "claims_history")
    apply_to_history(spark, root, read_table(spark, base, "rx_claims"))
    return latest(spark, root)


def payer_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """How often and how fast unpaid claims turn paid, per payer message and priority."""
    return H.payer_outcomes(prepared_claims(spark, base))


def cash_restatement(spark: SparkSession, base: str) -> DataFrame:
    """Each month's cash at its end and at every later month's end."""
    last_extract = read_table(spark, base, "rx_claims").select(F.max("extracted_at")).scalar()
    return H.cash_restatement(prepared_claims(spark, base), last_extract)


def rep_scorecard_monthly(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """The rep scorecard for each month of the window."""
    return R.rep_scorecard_monthly(windowed_claims(spark, base, params))


def filter_choice_kpis(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """Headline figures for every date range and rep of the report filters."""
    return R.filter_choice_kpis(prepared_claims(spark, base, params), params)


def overdue_refills(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """Prescriptions that have run out without a paid refill."""
    prepared = C.prepare_claims(read_table(spark, base, "rx_claims"), params.floor, ("days_supply",))
    return O.overdue_refills(C.claims_current_state(prepared, ("days_supply",)), params)


def prescriber_leads(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """Public drug-spend volume per prescriber and brand beside the scripts sent here."""
    spend = D.convert_drug_spend(read_table(spark, base, "drug_spend"))
    return O.prescriber_leads(spend, windowed_claims(spark, base, params), prepared_roster(spark, base))


def underpaid_claims(spark: SparkSession, base: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """Paid claims that brought less than their acquisition cost."""
    prepared = C.prepare_claims(read_table(spark, base, "rx_claims"), params.floor, ("payer_name",))
    return O.underpaid_claims(C.claims_in_window(prepared, params))
