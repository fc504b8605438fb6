"""Claims preparation: from landed extract lines to typed claim rows.

Every claim report reads the prepared claims produced here. The preparation is
one narrow projection (parse dates and amounts, clean labels) followed by a
single shuffle that removes re-delivered copies of the same extract line.
Filtering on the history floor happens before that shuffle so dropped lines
never cross the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import written
from ..sources.storage import exists
from ..sources.tables import RAW_CLAIMS
from ..functions.text import (MONEY, blank_to_null, integer_text, money, month_of, parse_claim_date,
                              parse_strict_mdy, title_case, zip5)
from ..params import HISTORY_FLOOR, ReportParams, as_date

LINE_KEY = ["feed_file", "feed_row"]

PREPARED_COLUMNS = [
    "feed_file", "feed_row", "extracted_at", "claim_date", "month", "rx_number", "patient_full_name", "drug",
    "rep", "prescriber_full_name", "npi", "zip", "prescriber_city", "prescriber_state", "inventory_type", "paid",
    "wac_price", "wac_value", "program_cost", "infusions", "potential_raw", "rx_priority", "primary_claim_message",
]

# How drifting claim feeds map onto the prepared columns: target -> accepted
# source columns, first present wins.
CLAIM_ALIASES = {
    "marketer_name": ["marketer_name", "Marketer Name"],
    "biz_dev_name": ["biz_dev_name", "Biz Dev Name"],
    "total_price_paid": ["total_price_paid", "Total Price Paid"],
    "wac_price": ["wac_price", "WAC Price"],
    "wac_value": ["wac_value", "WAC Value"],
    "program_value": ["program_value", "340B Value", "340b_value"],
    "infusions": ["infusions", "Infusions"],
    "inventory_group": ["inventory_group", "Inventory Group"],
}


def ts_lit(day: dt.date | dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal at midnight of ``day`` (no time-zone shift)."""
    return F.lit(as_date(day).isoformat() + " 00:00:00").cast("timestamp_ntz")


def conform_schema(raw: DataFrame, aliases: dict[str, list[str]] = CLAIM_ALIASES) -> DataFrame:
    """Rename alias columns to their target names and add absent ones as null.

    Decided from ``df.columns`` alone, so it costs nothing at run time and
    unknown columns pass through untouched.
    """
    present = set(raw.columns)
    out = raw
    for target, names in aliases.items():
        found = next((n for n in names if n in present), None)
        if found is None:
            out = out.withColumn(target, F.lit(None).cast("string"))
        elif found != target:
            out = out.withColumnRenamed(found, target)
    return out


def inventory_type(col: Column) -> Column:
    """``340B`` for program stock (text containing ``340``), otherwise ``Rx``."""
    return F.when(F.coalesce(col.contains("340"), F.lit(False)), F.lit("340B")).otherwise(F.lit("Rx"))


def _line_columns(raw: DataFrame) -> list[Column]:
    rep = F.coalesce(blank_to_null("marketer_name"), blank_to_null("biz_dev_name"), F.lit("Unknown"))
    drug = F.coalesce(title_case(blank_to_null("dispensed_drug")), F.lit("Unknown"))
    paid = money("total_price_paid")
    wac_price = money("wac_price")
    return [
        F.col("feed_file"), F.col("feed_row"), F.col("extracted_at"),
        parse_claim_date("created_on").alias("claim_date"),
        F.col("rx_number"), F.col("patient_full_name"), drug.alias("drug"), rep.alias("rep"),
        F.col("prescriber_full_name"), integer_text("prescriber_npi").alias("npi"),
        zip5("prescriber_zip_code").alias("zip"), F.col("prescriber_city"), F.col("prescriber_state"),
        inventory_type(F.col("inventory_group")).alias("inventory_type"),
        paid.alias("paid"), wac_price.alias("wac_price"), money("wac_value").alias("wac_value"),
        money("program_value").alias("program_cost"), money("infusions", default=1).alias("infusions"),
        F.when(paid == 0, wac_price).otherwise(F.lit(0).cast(MONEY)).alias("potential_raw"),
        F.col("rx_priority"), F.col("primary_claim_message"),
    ]


def prepare_claims(raw: DataFrame, floor: dt.date = HISTORY_FLOOR, extra: tuple[str, ...] = (),
                   until: dt.date | None = None) -> DataFrame:
    """One typed, cleaned row per distinct extract line dated on or after ``floor``.

    Lines whose date cannot be read, or that fall before the floor, are left
    out (see :func:`quarantine_claims`). Re-delivered copies of a line count
    once. ``extra`` names landed columns to carry along as they are. A report on a
    shorter time passes its own first day as ``floor`` and its last midnight as
    ``until``: copies of a line share its date, so other lines needn't be shuffled.

    Plan: the lines are hash-partitioned on (file, line) first, then parsed.
    Removing copies needs that shuffle anyway, and placing it before the
    parsing spreads the text work over all shuffle partitions, whatever the
    layout of the landed files (one large row group, or unsplittable
    compressed extracts). Duplicates are then dropped by key inside that
    partitioning (no second exchange), which keeps the dedup prunable: a
    report that needs five columns reads and shuffles only those five.
    """
    conformed = conform_schema(raw)
    spread = conformed.repartition(*LINE_KEY)
    lines = spread.select(*_line_columns(spread), *extra)
    kept = lines.filter(F.col("claim_date") >= ts_lit(floor))
    if until is not None:
        kept = kept.filter(F.col("claim_date") <= ts_lit(until))
    return (kept.dropDuplicates(LINE_KEY)
            .withColumn("month", month_of("claim_date"))
            .select(*PREPARED_COLUMNS, *extra))


def quarantine_claims(raw: DataFrame, floor: dt.date = HISTORY_FLOOR) -> DataFrame:
    """Distinct extract lines the prepare job drops, with the reason.

    ``bad_date`` when the date text is missing or unreadable, ``before_floor``
    when it reads but precedes the history floor.
    """
    parsed = raw.select("feed_file", "feed_row", "created_on",
                        parse_claim_date("created_on").alias("claim_date"))
    reason = (F.when(F.col("claim_date").isNull(), F.lit("bad_date"))
              .when(F.col("claim_date") < ts_lit(floor), F.lit("before_floor")))
    return (parsed.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .dropDuplicates(LINE_KEY)
            .select("feed_file", "feed_row", "created_on", "reason"))


def prepare_counts(raw: DataFrame, floor: dt.date = HISTORY_FLOOR) -> DataFrame:
    """One row: distinct lines, kept lines and lines dropped per reason."""
    parsed = (raw.select("feed_file", "feed_row", parse_claim_date("created_on").alias("d"))
              .dropDuplicates(LINE_KEY))
    return parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("d") >= ts_lit(floor)).alias("kept"),
        F.count_if(F.col("d").isNull()).alias("bad_date"),
        F.count_if(F.col("d") < ts_lit(floor)).alias("before_floor"),
    )


def write_prepared_claims(prepared: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store prepared claims as Parquet partitioned by month.

    Month partitions let every windowed report prune whole folders. When the table
    exists, only the months present in ``prepared`` are rewritten; they keep the lines
    they had, and a line delivered again replaces its older copy.
    """
    spark = prepared.sparkSession
    if mode == "overwrite" and exists(spark, path):
        held = spark.read.schema(prepared.schema).parquet(path).join(prepared.select("month").distinct(), "month", "left_semi")
        held = held.join(prepared.select(*LINE_KEY), LINE_KEY, "left_anti").select(*prepared.columns)
        prepared = written(held.unionByName(prepared), "prepared_months")
    prepared.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def stored_claims(spark: SparkSession, path: str, since: dt.date, until: dt.date | None = None) -> DataFrame:
    """Claims of a prepared table from ``since`` to midnight of ``until``; other months aren't read."""
    schema = prepare_claims(spark.createDataFrame([], RAW_CLAIMS)).schema
    kept = spark.read.schema(schema).parquet(path).select(*PREPARED_COLUMNS).filter(
        (F.col("claim_date") >= ts_lit(since)) & (F.col("month") >= since.isoformat()[:7]))
    if until is not None:
        kept = kept.filter((F.col("claim_date") <= ts_lit(until)) & (F.col("month") <= until.isoformat()[:7]))
    return kept


def age_revenue(claims: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Claims with the list price of unpaid ones as ``recoverable`` inside the recovery horizon, else ``lost``."""
    unpaid = (F.col("paid") == 0) & (F.col("wac_price") > 0)
    recent = F.col("claim_date") >= ts_lit(params.recovery_cutoff)
    zero = F.lit(0).cast(MONEY)
    return (claims.withColumn("recoverable", F.when(unpaid & recent, F.col("wac_price")).otherwise(zero))
            .withColumn("lost", F.when(unpaid & ~recent, F.col("wac_price")).otherwise(zero)))


def claims_in_window(prepared: DataFrame, params: ReportParams = ReportParams(), chart_revenue: bool = False,
                     rep: str | None = None) -> DataFrame:
    """Prepared claims inside the reporting window, with unfilled value aged.

    The window also bounds ``month``, so a prepared table stored by month is read
    only in part. With ``chart_revenue``, a ``chart_revenue`` column adds actual and
    recoverable revenue. ``rep`` narrows the window to one rep (``All`` or None keeps
    every rep).
    """
    w = params.window
    months = F.col("month").between(w.start.isoformat()[:7], w.end.isoformat()[:7])
    in_window = prepared.filter(F.col("claim_date").between(ts_lit(w.start), ts_lit(w.end)) & months)
    if rep is not None and rep != "All":
        in_window = in_window.filter(F.col("rep") == F.lit(rep))
    out = age_revenue(in_window, params)
    if chart_revenue:
        out = out.withColumn("chart_revenue", (F.col("paid") + F.col("recoverable")).cast(MONEY))
    return out


def claim_date_bounds(prepared: DataFrame, custom_days: int = 360) -> DataFrame:
    """Earliest and latest claim dates and the default custom window start."""
    return prepared.agg(
        F.min("claim_date").alias("min_date"),
        F.max("claim_date").alias("max_date"),
        F.count(F.lit(1)).alias("rows"),
    ).select("min_date", "max_date",
             (F.col("max_date") - F.make_dt_interval(F.lit(custom_days))).alias("default_start"), "rows")


def claims_current_state(prepared: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One current row per claim (same ``rx_number`` and claim day).

    The latest extract wins (ties: greatest file, then line). ``versions``
    counts the distinct lines seen for the claim. The winner is picked with a
    single aggregate over a struct, so each claim is reduced map-side before
    the shuffle instead of being sorted as a whole group; prepared lines are
    already distinct, so ``versions`` is a plain count.
    """
    claims = prepared.filter(F.col("rx_number").isNotNull()).withColumn("claim_day", F.to_date("claim_date"))
    order = F.struct("extracted_at", "feed_file", "feed_row")
    payload = F.struct("feed_file", "feed_row", "extracted_at", "paid", "wac_price", "rep", "drug", "npi",
                       "rx_priority", *extra)
    agg = claims.groupBy("rx_number", "claim_day").agg(
        F.max_by(payload, order).alias("cur"), F.count(F.lit(1)).alias("versions"),
        F.min("extracted_at").alias("first_extracted_at"))
    return agg.select("rx_number", "claim_day", "cur.feed_file", "cur.feed_row", "cur.extracted_at",
                      "first_extracted_at", "versions", "cur.paid", "cur.wac_price", "cur.rep", "cur.drug", "cur.npi",
                      "cur.rx_priority", *[f"cur.{c}" for c in extra])


def extract_delivery_audit(raw: DataFrame, late_days: int = 7) -> DataFrame:
    """Per landed extract file: distinct lines, times delivered and late lines.

    A line is late when its claim date is more than ``late_days`` days
    before the day the file was extracted.
    """
    per_line = raw.groupBy("feed_file", "feed_row").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("extracted_at").alias("extracted_at"),
        F.first(parse_claim_date("created_on"), ignorenulls=True).alias("claim_date"),
    )
    late = F.col("claim_date") < F.date_sub(F.to_date("extracted_at"), late_days).cast("timestamp_ntz")
    return (per_line.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("n").alias("rows"),
        F.min("extracted_at").alias("extracted_at"),
        F.count_if(late).alias("late_lines"),
    ).select("feed_file", "lines", (F.col("rows") / F.col("lines")).cast("bigint").alias("copies"),
             "extracted_at", "late_lines")
      .orderBy("feed_file"))


def strict_claim_lines(raw: DataFrame) -> DataFrame:
    """Distinct lines typed for the console report, with strict ``MM-dd-yyyy`` dates.

    ``claim_date`` is null for rejected lines; no floor is applied.
    """
    return (raw.select(
        "feed_file", "feed_row", "created_on", "patient_full_name", "dispensed_drug", "rx_priority",
        parse_strict_mdy("created_on").alias("claim_date"),
        money("total_price_paid").alias("paid"), money("wac_value").alias("wac_value"),
        money("program_value").alias("program_cost"))
        .dropDuplicates(LINE_KEY)
        .withColumn("month", month_of("claim_date")))


CURRENT_COLUMNS = ["rx_number", "claim_day", "feed_file", "feed_row", "extracted_at", "first_extracted_at",
                   "versions", "paid", "wac_price", "rep", "drug", "npi", "rx_priority"]


def claim_versions(prepared: DataFrame) -> DataFrame:
    """Per claim: the latest version, and the set of (file, line) keys seen for it.

    The key set is what makes re-applying an extract a no-op; its size is
    the number of extract lines of one claim (its re-sends), not of a
    prescriber or a patient.
    """
    claims = prepared.filter(F.col("rx_number").isNotNull()).withColumn("claim_day", F.to_date("claim_date"))
    order = F.struct("extracted_at", "feed_file", "feed_row")
    payload = F.struct("feed_file", "feed_row", "extracted_at", "paid", "wac_price", "rep", "drug", "npi",
                       "rx_priority")
    return claims.groupBy("rx_number", "claim_day").agg(
        F.max_by(payload, order).alias("cur"), F.min("extracted_at").alias("first_extracted_at"),
        F.array_distinct(F.collect_list(F.struct("feed_file", "feed_row"))).alias("seen"))


def merge_current_state(current: DataFrame | None, prepared: DataFrame) -> DataFrame:
    """Upsert newly prepared lines into a current-claims table (with its ``seen`` keys).

    A claim's row is replaced only by a later version; the seen keys are a
    set union, so applying the same extract twice changes nothing. Only the
    claims present in the new lines are recomputed: the rest of the table is
    passed through by an anti-join.
    """
    fresh = claim_versions(prepared)
    if current is None:
        return fresh
    key = ["rx_number", "claim_day"]
    touched = current.join(fresh.select(*key), key, "left_semi")
    untouched = current.join(fresh.select(*key), key, "left_anti")
    both = touched.unionByName(fresh)
    order = F.struct("cur.extracted_at", "cur.feed_file", "cur.feed_row")
    merged = both.groupBy(*key).agg(
        F.max_by("cur", order).alias("cur"), F.min("first_extracted_at").alias("first_extracted_at"),
        F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"))
    return untouched.unionByName(merged)


def current_state_rows(versions: DataFrame) -> DataFrame:
    """The public columns of a current-claims table."""
    return versions.select("rx_number", "claim_day", "cur.feed_file", "cur.feed_row", "cur.extracted_at",
                           "first_extracted_at", F.size("seen").cast("bigint").alias("versions"), "cur.paid",
                           "cur.wac_price", "cur.rep", "cur.drug", "cur.npi", "cur.rx_priority")
