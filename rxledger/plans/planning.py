"""Planning jobs: cash forecasts and fill propensity of the open worklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import month_of
from ..operators import claims as C
from ..operators import infusions as I
from ..operators import propensity as PR
from ..operators import unfilled as U
from ..operators.forecast import trend_forecast
from ..params import DEFAULTS
from ..sources.tables import read_table
from .claims import prepared_claims
from .infusions import prepared_ledger


def monthly_cash_history(spark: SparkSession, base: str) -> DataFrame:
    """Program (340B) claim cash and infusion cash per month over all history."""
    program = (prepared_claims(spark, base).filter(F.col("inventory_type") == "340B")
               .groupBy("month").agg(F.sum("paid").alias("cash"))
               .select(F.lit("program_cash").alias("series"), "month", "cash"))
    infusion = (I.daily_infusions(prepared_ledger(spark, base))
                .groupBy(month_of("service_day").alias("month")).agg(F.sum("paid").alias("cash"))
                .select(F.lit("infusion_cash").alias("series"), "month", "cash"))
    return program.unionByName(infusion)


def monthly_cash_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next three months of program and infusion cash from the trend of each series."""
    return trend_forecast(monthly_cash_history(spark, base), horizon=3)


def unfilled_fill_propensity(spark: SparkSession, base: str) -> DataFrame:
    """Open unpaid scripts scored by their chance of payment within 30 days, highest expected value first.

    Only extracts received by the report's as-of date are used, both to learn from
    and to tell which claims are still unpaid.
    """
    known = prepared_claims(spark, base).filter(F.col("extracted_at") < F.date_add(F.lit(DEFAULTS.as_of), 1))
    model = PR.fit(PR.labelled_examples(known, DEFAULTS.horizon_days))
    current = known.join(C.claims_current_state(known).select("feed_file", "feed_row"), ["feed_file", "feed_row"], "left_semi")
    open_rows = U.triage_unfilled(U.open_unfilled(current, DEFAULTS), read_table(spark, base, "priority_rules"))
    scored = PR.score(model, open_rows.drop("priority"))
    return (scored.select("feed_file", "feed_row", "claim_date", "days_open", "rx_number", "priority", "bucket",
                          "drug", "rep", "wac_price", F.col("propensity"),
                          (F.col("propensity") * F.col("wac_price").cast("double")).alias("expected_value"))
            .orderBy(F.col("expected_value").desc(), "feed_file", "feed_row"))
