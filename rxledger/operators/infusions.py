"""Infusion ledger: preparation, daily roll-up, running cash and projections.

Only the preparation touches ledger rows; everything after it works on one
row per service day, so the unpartitioned running-total windows below run
over a few thousand rows at most, whatever the ledger size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import MONEY, money, month_of, strip_ws
from ..params import ReportParams
from .common import TOTAL, dsum, guarded_ratio

# Whole-text service date forms: M/d/yyyy, or ISO yyyy-MM-dd with an optional HH:mm:ss.
LEDGER_DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")


def ledger_day(text: Column) -> Column:
    """Calendar day of ``text`` in one of the whole-text forms, else null."""
    return F.coalesce(*[F.try_to_date(text, f) for f in LEDGER_DATE_FORMATS])


def repair_service_day(service_date: Column, paid_date: Column) -> Column:
    """Service day from free text; the first rule that yields a date wins.

    1. The whole text as ``M/d/yyyy`` or ISO date (optional time).
    2. A range ``a-b`` holding ``/``: the text after the last ``-``.
    3. A space-separated list whose first word is ``M/d/yyyy``: the last word
       as ``M/d`` in that year.
    4. The day of the payment date.
    """
    t = strip_ws(service_date)
    after_dash = F.when(t.contains("/") & t.contains("-"), ledger_day(F.substring_index(t, "-", -1)))
    words = F.split(t, r"(?U)\s+")
    first_day = F.try_to_date(F.get(words, 0), "M/d/yyyy")
    listed = F.when(F.regexp_like(t, F.lit(r"(?U)\s")) & first_day.isNotNull(),
                    F.try_to_date(F.concat(F.element_at(words, -1), F.lit("/"), F.year(first_day).cast("string")),
                                  "M/d/yyyy"))
    return F.coalesce(ledger_day(t), after_dash, listed, F.to_date(paid_date))


def prepare_infusions(raw: DataFrame) -> DataFrame:
    """Dated, typed ledger lines; subtotal and blank rows (no patient) are dropped."""
    return raw.filter(F.col("patient").isNotNull()).select(
        "source_workbook", "sheet_row", "patient",
        repair_service_day(F.col("service_date"), F.col("paid_date")).alias("service_day"),
        money("reimbursement").alias("paid"), money("sprx_paid").alias("partner_paid"),
        F.coalesce(F.col("number_of_infusions").try_cast(MONEY), F.lit(0).cast(MONEY)).alias("infusions"),
        "service_date", "paid_date")


LEDGER_COLUMNS = ["source_workbook", "sheet_row", "patient", "service_day", "paid", "partner_paid", "infusions"]


def undated_rows(prepared: DataFrame) -> DataFrame:
    """Prepared rows whose service day could not be recovered, for correction."""
    return (prepared.filter(F.col("service_day").isNull())
            .select("source_workbook", "sheet_row", "patient", "service_date", "paid_date", "paid", "infusions")
            .orderBy("source_workbook", "sheet_row"))


def daily_infusions(prepared: DataFrame) -> DataFrame:
    """Cash, partner-paid and infusions per service day; undated rows drop out."""
    return (prepared.filter(F.col("service_day").isNotNull()).groupBy("service_day")
            .agg(dsum("paid").alias("paid"), dsum("partner_paid").alias("partner_paid"),
                 dsum("infusions").alias("infusions"))
            .orderBy("service_day"))


def running_totals(daily: DataFrame, rate: float = 0.30) -> DataFrame:
    """Running cash, partner-paid and infusions over all history, and the partner's share."""
    run = Window.orderBy("service_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily
            .withColumn("running_cash", F.sum("paid").over(run).cast(TOTAL))
            .withColumn("running_partner_paid", F.sum("partner_paid").over(run).cast(TOTAL))
            .withColumn("running_infusions", F.sum("infusions").over(run).cast(TOTAL))
            .withColumn("partner_earned", (F.col("running_cash") * F.lit(rate).cast("decimal(10,4)")).cast(TOTAL))
            .select("service_day", "paid", "infusions", "running_cash", "running_partner_paid", "running_infusions",
                    "partner_earned")
            .orderBy("service_day"))


def in_window(days: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    w = params.window
    return days.filter(F.col("service_day").between(F.lit(w.start), F.lit(w.end)))


def infusion_kpis(daily_in_window: DataFrame, estimate: int = 37500) -> DataFrame:
    """Cash, unpaid infusions (on days with no payment), projected cash and cash per paid infusion."""
    unpaid_day = F.col("paid") == 0
    agg = daily_in_window.agg(
        dsum("paid").alias("cash"),
        dsum(F.when(unpaid_day, F.col("infusions"))).alias("unpaid"),
        dsum("infusions").alias("infusions"))
    return agg.select(
        "cash", "unpaid",
        (F.col("cash") + F.col("unpaid") * F.lit(estimate)).cast(TOTAL).alias("projected"),
        "infusions",
        guarded_ratio(F.col("cash"), F.col("infusions") - F.col("unpaid")).alias("per_paid_infusion"))


def infusion_projection(running_in_window: DataFrame, estimate: int = 37500) -> DataFrame:
    """Projected cumulative cash: the window's last running cash plus running unpaid-day estimates.

    The curve is null on days that carried a payment.
    """
    proj = F.when(F.col("paid") == 0, F.col("infusions") * F.lit(estimate)).otherwise(F.lit(0)).cast(TOTAL)
    ordered = Window.orderBy("service_day")
    run = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (running_in_window.withColumn("projected_daily", proj)
            .withColumn("_last_cash", F.last("running_cash").over(whole))
            .withColumn("curve", F.when(F.col("paid") == 0, (F.col("_last_cash") + F.sum("projected_daily").over(run))
                                        .cast(TOTAL)))
            .select("service_day", "running_cash", "projected_daily", "curve").orderBy("service_day"))


def infusion_monthly_cash(running_in_window: DataFrame) -> DataFrame:
    """Per month: the step of the monthly maximum running cash, beside the plain monthly sum.

    The first month shown keeps its whole maximum, so it absorbs all earlier
    cash.
    """
    monthly = running_in_window.groupBy(month_of("service_day").alias("month")).agg(
        F.max("running_cash").alias("max_running"), dsum("paid").alias("paid_sum"))
    prev = F.lag("max_running").over(Window.orderBy("month"))
    return (monthly.withColumn("monthly_cash", F.coalesce(F.col("max_running") - prev, F.col("max_running"))
                               .cast(TOTAL))
            .select("month", F.col("max_running").cast(TOTAL).alias("max_running"), "monthly_cash", "paid_sum")
            .orderBy("month"))
