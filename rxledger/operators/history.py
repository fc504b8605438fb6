"""Claims over time: their versions, when unpaid ones turned paid, and how closed months changed.

A claim is one Rx number on one calendar day. Every extract line of it is a
version, in the order of extract time, then file, then line. Lines without an
Rx number are no claims. Inputs are prepared claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import TOTAL, guarded_pct
from .unfilled import message_key

CLAIM = ["rx_number", "claim_day"]
VERSION_ORDER = ["extracted_at", "feed_file", "feed_row"]
LINE_COLUMNS = [*CLAIM, *VERSION_ORDER, "paid", "wac_price", "rep", "drug", "npi", "rx_priority", "primary_claim_message"]


def claim_lines(prepared: DataFrame) -> DataFrame:
    """The lines that belong to a claim, with their claim day."""
    return prepared.filter(F.col("rx_number").isNotNull()).withColumn("claim_day", F.to_date("claim_date"))


def number_versions(lines: DataFrame) -> DataFrame:
    """Each line as a version of its claim, with the time from which and until which it was valid."""
    order = Window.partitionBy(*CLAIM).orderBy(*VERSION_ORDER)
    turned_paid = (F.col("paid") > 0) & (F.lag("paid").over(order) == 0)
    return lines.select(
        *CLAIM, F.row_number().over(order).cast("bigint").alias("version"), F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(order).alias("valid_to"), F.lead(F.lit(1)).over(order).isNull().alias("is_current"),
        F.coalesce(turned_paid, F.lit(False)).alias("turned_paid"), "feed_file", "feed_row", "paid", "wac_price", "rep",
        "drug", "npi", "rx_priority", "primary_claim_message")


def merge_history(history: DataFrame | None, prepared: DataFrame) -> DataFrame:
    """A history table with newly prepared lines put in their place.

    Only claims that the new lines touch are numbered again. Lines already there
    are not added twice, so applying an extract again changes nothing.
    """
    fresh = claim_lines(prepared).select(*LINE_COLUMNS)
    if history is None:
        return number_versions(fresh)
    touched = fresh.select(*CLAIM).distinct()
    held = history.join(touched, CLAIM, "left_semi").withColumnRenamed("valid_from", "extracted_at").select(*LINE_COLUMNS)
    lines = held.unionByName(fresh).dropDuplicates(["feed_file", "feed_row"])
    return history.join(touched, CLAIM, "left_anti").unionByName(number_versions(lines))


def payer_outcomes(prepared: DataFrame) -> DataFrame:
    """How many claims that began unpaid turned paid, and after how many days, per payer message and priority."""
    order = F.struct(*VERSION_ORDER)
    claims = claim_lines(prepared).groupBy(*CLAIM).agg(
        F.min_by(F.struct("paid", "primary_claim_message", "rx_priority"), order).alias("first"),
        F.min(F.when(F.col("paid") > 0, F.col("extracted_at"))).alias("paid_at"))
    began_unpaid = claims.filter(F.col("first.paid") == 0).select(
        F.coalesce(message_key(F.col("first.primary_claim_message")), F.lit("Unknown")).alias("message"),
        F.coalesce("first.rx_priority", F.lit("Unknown")).alias("priority"),
        F.datediff(F.to_date("paid_at"), "claim_day").alias("days"))
    return (began_unpaid.groupBy("message", "priority").agg(
        F.count(F.lit(1)).alias("claims"), F.count("days").alias("turned_paid"), F.count_if(F.col("days") <= 30).alias("paid_30"),
        F.avg("days").alias("mean_days"), F.median("days").alias("median_days"))
        .select("message", "priority", "claims", "turned_paid", "paid_30",
                guarded_pct(F.col("turned_paid"), F.col("claims")).alias("paid_rate"), "mean_days", "median_days")
        .orderBy(F.col("claims").desc(), "message", "priority"))


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def cash_restatement(prepared: DataFrame, last_extract: Column) -> DataFrame:
    """Each month's claims and cash as the books showed them at its end and at every later month's end.

    ``last_extract`` is the time of the latest extract, up to whose month the books
    are read. Every version counts as its change from the version before, in the
    month it was extracted; the running sum of those changes is what the books show.
    """
    order = Window.partitionBy(*CLAIM).orderBy(*VERSION_ORDER)
    before = F.lag("paid").over(order)
    changes = claim_lines(prepared).select(
        F.date_format("claim_day", "yyyy-MM").alias("month"), _month_number(F.col("claim_day")).alias("number"),
        F.greatest(_month_number(F.col("extracted_at")) - _month_number(F.col("claim_day")), F.lit(0)).alias("lag"),
        (F.col("paid") - F.coalesce(before, F.lit(0))).alias("change"), before.isNull().cast("bigint").alias("new"))
    sums = changes.groupBy("month", "number", "lag").agg(F.sum("change").alias("change"), F.sum("new").alias("new"))
    last_lag = F.greatest(_month_number(last_extract) - F.col("number"), F.lit(0))
    grid = sums.select("month", "number").distinct().select("month", F.explode(F.sequence(F.lit(0), last_lag)).alias("lag"))
    so_far = Window.partitionBy("month").orderBy("lag")
    return (grid.join(sums.drop("number"), ["month", "lag"], "left").select(
        "month", "lag", F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("claims"),
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast(TOTAL).alias("cash"),
        F.coalesce("change", F.lit(0)).cast(TOTAL).alias("change")).orderBy("month", "lag"))
