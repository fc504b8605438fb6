"""The nightly run: write all prepared tables, then publish the standing reports from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import claims as C
from ..operators import infusions as I
from ..operators import providers as P
from ..operators import remittances as M
from ..operators import revenue as R
from ..operators import unfilled as U
from ..operators.common import TOTAL
from ..params import DEFAULTS, ReportParams
from ..session import scratch_path
from ..sources.tables import read_table
from .claims import claims_prepare
from .infusions import infusions_prepare
from .providers import prepared_roster
from .remittances import prepared_remittances, tracker_prepare

# Column whose sum is listed for each dataset; None where there is no amount.
AMOUNTS = {
    "claims_prepare": "paid", "infusions_prepare": "paid", "remittances_prepare": "revenue", "tracker_prepare": None,
    "roster_prepare": None, "rep_scorecard": "revenue", "monthly_program_cash": "cash", "unfilled_by_reason": "wac",
    "bucket_summary": "wac", "infusion_monthly_cash": "paid_sum", "remittance_summary": "revenue", "roster_activity": "revenue",
}


def refresh(spark: SparkSession, base: str, out: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """Write the prepared tables and the reports into ``out``, a new folder for each run.

    A run never touches the folder of an earlier one, so readers keep whole tables
    while it works, and a failed run is simply repeated. The reports read the written tables only. Returns one row per dataset with its
    rows and amount, counted from the written files.
    """
    tables = {
        "claims_prepare": claims_prepare(spark, base, params), "infusions_prepare": infusions_prepare(spark, base),
        "remittances_prepare": prepared_remittances(spark, base), "tracker_prepare": tracker_prepare(spark, base),
        "roster_prepare": prepared_roster(spark, base),
    }

    def store(name: str, df: DataFrame, *by: str) -> DataFrame:
        df.write.partitionBy(*by).parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    kept = {name: store(name, df, *(["month"] if name == "claims_prepare" else [])) for name, df in tables.items()}
    claims = kept["claims_prepare"]
    window = C.claims_in_window(claims, params)
    days = I.running_totals(I.daily_infusions(kept["infusions_prepare"]), params.partner_rate)
    triaged = U.triage_unfilled(U.open_unfilled(claims, params), read_table(spark, base, "priority_rules"))
    reports = {
        "rep_scorecard": R.rep_scorecard(window), "monthly_program_cash": R.monthly_program_cash(window),
        "unfilled_by_reason": U.unfilled_by_reason(U.reason_rows(claims, params)), "bucket_summary": U.bucket_summary(triaged),
        "infusion_monthly_cash": I.infusion_monthly_cash(I.in_window(days, params)),
        "remittance_summary": M.remittance_summary(kept["remittances_prepare"]),
        "roster_activity": P.roster_activity(kept["roster_prepare"], P.scripts_by_npi(window)),
    }
    kept |= {name: store(name, df) for name, df in reports.items()}
    listed = None
    for name, df in kept.items():
        amount = F.coalesce(F.sum(AMOUNTS[name]), F.lit(0)) if AMOUNTS[name] else F.lit(None)
        row = df.agg(F.count(F.lit(1)).alias("rows"), amount.cast(TOTAL).alias("amount")).select(
            F.lit(name).alias("dataset"), F.lit("table" if name in tables else "report").alias("kind"), "rows", "amount")
        listed = row if listed is None else listed.unionByName(row)
    return listed


def daily_refresh(spark: SparkSession, base: str) -> DataFrame:
    """One nightly run into a new folder; one row per dataset."""
    return refresh(spark, base, scratch_path(spark, "daily_refresh"))
