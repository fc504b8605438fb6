"""Revenue reports over windowed claims.

All inputs are windowed claims (see ``claims_in_window``). Each report is a
single aggregation that Spark runs as a partial aggregate per task, one
shuffle of the small partial results, and a final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..params import FILTER_RANGES, ReportParams, window_for
from .claims import age_revenue, claim_date_bounds, ts_lit
from .common import TOTAL, dsum, guarded_pct, guarded_ratio, top_n


def _scorecard_aggs():
    return [
        F.count("rx_number").alias("scripts"),
        F.count_if(F.col("paid") > 0).alias("filled"),
        dsum("paid").alias("revenue"),
        dsum("recoverable").alias("recoverable"),
    ]


def _scorecard_columns(*keys: str):
    return [*keys, "scripts", "filled", (F.col("scripts") - F.col("filled")).alias("unfilled"),
            guarded_pct(F.col("filled"), F.col("scripts")).alias("fill_rate"), "revenue", "recoverable"]


def rep_scorecard(windowed: DataFrame, n: int | None = None) -> DataFrame:
    """Per rep: scripts, filled, unfilled, fill rate, revenue and recoverable value.

    Scripts count non-null Rx numbers while filled counts paid rows, so a
    fill rate can pass 100. Ordered by revenue, highest first.
    """
    agg = windowed.groupBy("rep").agg(*_scorecard_aggs()).select(*_scorecard_columns("rep"))
    return top_n(agg, n, F.col("revenue").desc(), F.col("rep").asc())


def rep_scorecard_monthly(windowed: DataFrame) -> DataFrame:
    """The rep scorecard for each month in which the rep has claims."""
    keys = ("rep", "month")
    return windowed.groupBy(*keys).agg(*_scorecard_aggs()).select(*_scorecard_columns(*keys)).orderBy(*keys)


def principal_scorecards(users: DataFrame, windowed: DataFrame) -> DataFrame:
    """Every user's rep scorecard at once.

    Which user sees a claim depends only on its rep and prescriber, so the
    claims are first rolled up per (rep, prescriber) and only those partial
    sums are paired with users; the fan-out to users never touches claim
    rows.
    """
    from .access import scope_claims

    pre = windowed.groupBy("rep", "prescriber_full_name").agg(
        F.count("rx_number").alias("s"), F.count_if(F.col("paid") > 0).alias("f"),
        F.sum("paid").alias("rv"), F.sum("recoverable").alias("rc"))
    seen = scope_claims(users, pre, keep=["rep", "prescriber_full_name", "s", "f", "rv", "rc"])
    agg = seen.groupBy("email", "rep").agg(
        F.sum("s").alias("scripts"), F.sum("f").alias("filled"), dsum("rv").alias("revenue"),
        dsum("rc").alias("recoverable"))
    return agg.select(*_scorecard_columns("email", "rep")).orderBy("email", F.col("revenue").desc(), "rep")


def _kpi_aggs(params: ReportParams):
    program = F.col("inventory_type") == "340B"
    zero = F.lit(0)
    return [
        dsum(F.when(program, F.col("paid")).otherwise(zero)).alias("actual_program"),
        dsum(F.when(program, F.col("recoverable")).otherwise(zero)).alias("program_recoverable"),
        dsum("lost").alias("lost_value"),
        F.coalesce(F.sum("infusions"), F.lit(0)).cast("bigint").alias("scripts"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("paid") > 0).alias("filled"),
        F.count_if((F.col("paid") == 0) & (F.col("claim_date") < ts_lit(params.recovery_cutoff))).alias("lost_count"),
    ]


def _kpi_columns(*keys):
    return [
        *keys, "actual_program",
        (F.col("actual_program") + F.col("program_recoverable")).cast(TOTAL).alias("potential_program"),
        "lost_value", "scripts", "rows", "filled",
        guarded_pct(F.col("filled"), F.col("rows")).alias("fill_rate"),
        (F.col("rows") - F.col("filled")).alias("unfilled"), "lost_count",
        guarded_ratio(F.col("actual_program"), F.col("scripts")).alias("per_script"),
    ]


def revenue_kpis(windowed: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """One row of headline figures: program cash and potential, lost value, scripts, fill rate.

    ``scripts`` is the summed infusion count, truncated; the fill rate is over
    rows, so a reversal (negative paid) counts as unfilled here.
    """
    return windowed.agg(*_kpi_aggs(params)).select(*_kpi_columns())


def principal_revenue_kpis(users: DataFrame, windowed: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Headline figures per user, including users who see no claims (all zero).

    As for the scorecards, claims are rolled up per (rep, prescriber) before
    they are paired with users; the infusion sum is truncated only at the end.
    """
    from .access import scope_claims

    program = F.col("inventory_type") == "340B"
    zero = F.lit(0)
    pre = windowed.groupBy("rep", "prescriber_full_name").agg(
        F.sum(F.when(program, F.col("paid")).otherwise(zero)).alias("ap"),
        F.sum(F.when(program, F.col("recoverable")).otherwise(zero)).alias("pr"),
        F.sum("lost").alias("lv"), F.sum("infusions").alias("inf"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("paid") > 0).alias("fl"),
        F.count_if((F.col("paid") == 0) & (F.col("claim_date") < ts_lit(params.recovery_cutoff))).alias("lc"))
    seen = scope_claims(users, pre, keep=["rep", "prescriber_full_name", "ap", "pr", "lv", "inf", "n", "fl", "lc"])
    per_user = seen.groupBy("email").agg(
        F.sum("ap").alias("actual_program"), F.sum("pr").alias("program_recoverable"), F.sum("lv").alias("lost_value"),
        F.sum("inf").alias("inf"), F.sum("n").alias("rows"), F.sum("fl").alias("filled"),
        F.sum("lc").alias("lost_count"))
    filled = users.select("email").join(per_user, "email", "left").select(
        "email",
        *[F.coalesce(F.col(c), F.lit(0)).cast(TOTAL).alias(c) for c in ("actual_program", "program_recoverable",
                                                                      "lost_value")],
        F.coalesce(F.col("inf"), F.lit(0)).cast("bigint").alias("scripts"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "filled", "lost_count")])
    return filled.select(*_kpi_columns("email")).orderBy("email")


def filter_choice_kpis(prepared: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Headline figures for every date range and rep that the report filters offer.

    Claims are summed per rep and claim date once; each range and the choice of all
    reps then add up those sums. A range without claims has one row of zeros.
    """
    aged = age_revenue(prepared, params).withColumn("program", F.col("inventory_type") == "340B")
    daily = aged.groupBy("rep", "claim_date").agg(
        F.sum(F.when(F.col("program"), F.col("paid"))).alias("actual_program"),
        F.sum(F.when(F.col("program"), F.col("recoverable"))).alias("program_recoverable"),
        F.sum("lost").alias("lost_value"), F.sum("infusions").alias("scripts"), F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("paid") > 0).alias("filled"),
        F.count_if((F.col("paid") == 0) & (F.col("claim_date") < ts_lit(params.recovery_cutoff))).alias("lost_count"))
    sums = daily.columns[2:]
    bounds = claim_date_bounds(prepared)
    presets = {name: window_for(params.as_of, preset) for name, preset in FILTER_RANGES.items()}
    spans = [(name, ts_lit(w.start), ts_lit(w.end)) for name, w in presets.items()]
    spans.append(("Custom", bounds.select("default_start").scalar(), bounds.select("max_date").scalar()))
    ranges = F.array(*[F.struct(F.lit(name).alias("date_range"), start.alias("range_start"), end.alias("range_end")) for name, start, end in spans])
    within = F.array_compact(F.array(*[F.when(F.col("claim_date").between(start, end), F.lit(name)) for name, start, end in spans]))
    by_rep = daily.withColumn("date_range", F.explode(within)).groupBy("date_range", "rep").agg(*[F.sum(c).alias(c) for c in sums])
    everyone = by_rep.groupBy("date_range").agg(F.lit("All").alias("rep"), *[F.sum(c).alias(c) for c in sums])
    offered = prepared.sparkSession.range(1).select(F.inline(ranges))
    found = offered.join(everyone, "date_range", "left").withColumn("rep", F.lit("All")).unionByName(
        offered.join(by_rep.filter(F.col("rep") != "All"), "date_range"))
    money = ("actual_program", "program_recoverable", "lost_value")
    filled = found.select("date_range", "rep", "range_start", "range_end", *[
        F.coalesce(c, F.lit(0)).cast(TOTAL if c in money else "bigint").alias(c) for c in sums])
    return filled.select(*_kpi_columns("date_range", "rep", "range_start", "range_end")).orderBy("date_range", "rep")


def _revenue_by(windowed: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    return (windowed.groupBy(key).agg(dsum("paid").alias("actual"), dsum("recoverable").alias("recoverable"))
            .select(F.col(key).alias(alias or key), "actual", "recoverable",
                    (F.col("actual") + F.col("recoverable")).cast(TOTAL).alias("total")))


def revenue_by_rep(windowed: DataFrame, n: int | None = None) -> DataFrame:
    """Actual, recoverable and total revenue per rep; all reps unless ``n`` is given."""
    return top_n(_revenue_by(windowed, "rep"), n, F.col("total").desc(), F.col("rep").asc())


def revenue_by_drug(windowed: DataFrame, n: int | None = 20) -> DataFrame:
    """Actual, recoverable and total revenue of the top ``n`` drugs by total."""
    return top_n(_revenue_by(windowed, "drug"), n, F.col("total").desc(), F.col("drug").asc())


def revenue_by_prescriber(windowed: DataFrame, n: int | None = 20) -> DataFrame:
    """Top ``n`` prescribers (name as landed) by total revenue, with scripts and fill rate."""
    named = windowed.filter(F.col("prescriber_full_name").isNotNull())
    agg = named.groupBy("prescriber_full_name").agg(
        dsum("paid").alias("actual"), dsum("recoverable").alias("recoverable"),
        F.count("rx_number").alias("scripts"), F.count_if(F.col("paid") > 0).alias("filled"))
    out = agg.select(
        F.col("prescriber_full_name").alias("prescriber"), "actual", "recoverable",
        (F.col("actual") + F.col("recoverable")).cast(TOTAL).alias("total"), "scripts", "filled",
        guarded_pct(F.col("filled"), F.col("scripts")).alias("fill_rate"))
    return top_n(out, n, F.col("total").desc(), F.col("prescriber").asc())


def monthly_program_cash(windowed: DataFrame) -> DataFrame:
    """Program (340B) cash per month present, ascending."""
    return (windowed.filter(F.col("inventory_type") == "340B")
            .groupBy("month").agg(dsum("paid").alias("cash")).orderBy("month"))


def cumulative_revenue(windowed: DataFrame) -> DataFrame:
    """Daily actual and recoverable revenue with running totals from the window start.

    The running sums use an unpartitioned window, which is safe because it
    runs over one row per day, not over claims.
    """
    daily = windowed.groupBy(F.to_date("claim_date").alias("day")).agg(
        dsum("paid").alias("actual"), dsum("recoverable").alias("recoverable"))
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily
            .withColumn("running_actual", F.sum("actual").over(run).cast(TOTAL))
            .withColumn("running_recoverable", F.sum("recoverable").over(run).cast(TOTAL))
            .withColumn("running_total", (F.col("running_actual") + F.col("running_recoverable")).cast(TOTAL))
            .orderBy("day"))


def reassign_credit(claims: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace the rep of claims whose trimmed prescriber is an override key.

    Keys compare exactly (case matters). The override table is a small rule
    table; it is broadcast when its size check passes.
    """
    rules = overrides.select(F.col("prescriber").alias("_ovr_key"), F.col("rep").alias("_ovr_rep"))
    keyed = claims.withColumn("_ovr_key", strip_ws("prescriber_full_name"))
    return (keyed.join(rules, "_ovr_key", "left")
            .withColumn("rep", F.coalesce(F.col("_ovr_rep"), F.col("rep")))
            .drop("_ovr_key", "_ovr_rep"))


def revenue_by_credited_rep(windowed: DataFrame, overrides: DataFrame) -> DataFrame:
    """Per credited rep: actual, recoverable, total and claim count after overrides."""
    credited = reassign_credit(windowed, overrides)
    agg = credited.groupBy("rep").agg(dsum("paid").alias("actual"), dsum("recoverable").alias("recoverable"),
                                      F.count(F.lit(1)).alias("claims"))
    return (agg.select("rep", "actual", "recoverable",
                       (F.col("actual") + F.col("recoverable")).cast(TOTAL).alias("total"), "claims")
            .orderBy(F.col("total").desc(), "rep"))


def monthly_financials(windowed: DataFrame, total: bool = True) -> DataFrame:
    """Per month: cash and program cost of paid rows, their spread, unpaid WAC value.

    Reversals (negative paid) add to no sum. With ``total``, a last ``TOTAL``
    row sums the months; no rows give no total row.
    """
    paid = F.col("paid") > 0
    zero = F.lit(0)
    agg = windowed.groupBy("month").agg(
        dsum(F.when(paid, F.col("paid")).otherwise(zero)).alias("paid_total"),
        dsum(F.when(paid, F.col("program_cost")).otherwise(zero)).alias("program_cost"),
        dsum(F.when(F.col("paid") == 0, F.col("wac_value")).otherwise(zero)).alias("unfilled_wac"))
    months = agg.select("month", "paid_total", "program_cost",
                        (F.col("paid_total") - F.col("program_cost")).cast(TOTAL).alias("spread"), "unfilled_wac")
    if not total:
        return months.orderBy("month")
    tot = months.agg(*[dsum(c).alias(c) for c in ("paid_total", "program_cost", "spread", "unfilled_wac")],
                     F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 0).select(
        F.lit("TOTAL").alias("month"), "paid_total", "program_cost", "spread", "unfilled_wac")
    return (months.withColumn("_last", F.lit(0)).unionByName(tot.withColumn("_last", F.lit(1)))
            .orderBy("_last", "month").drop("_last"))


def financial_kpis(windowed: DataFrame) -> DataFrame:
    """Window totals: cash, program and other revenue, program cost, spread, unpaid WAC value."""
    paid = F.col("paid") > 0
    zero = F.lit(0)
    agg = windowed.agg(
        dsum(F.when(paid, F.col("paid")).otherwise(zero)).alias("cash"),
        dsum(F.when(paid & (F.col("inventory_type") == "340B"), F.col("paid")).otherwise(zero)).alias("program_revenue"),
        dsum(F.when(paid, F.col("program_cost")).otherwise(zero)).alias("program_cost"),
        dsum(F.when(F.col("paid") == 0, F.col("wac_value")).otherwise(zero)).alias("unfilled_wac"))
    return agg.select("cash", "program_revenue",
                      (F.col("cash") - F.col("program_revenue")).cast(TOTAL).alias("other_revenue"),
                      "program_cost", (F.col("cash") - F.col("program_cost")).cast(TOTAL).alias("spread"),
                      "unfilled_wac")


def claims_export(windowed: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Windowed claim lines without patient identifiers, labelled with the window, newest first."""
    from .access import drop_identifiers

    labelled = drop_identifiers(windowed).drop("extracted_at")
    return (labelled.select(F.lit(params.window.label).alias("date_range"), *labelled.columns)
            .orderBy(F.col("claim_date").desc(), "feed_file", "feed_row"))
