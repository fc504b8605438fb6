"""Unfilled scripts: the follow-up worklist, triage and reason analysis.

Triage is a join against the priority rule table, which Spark broadcasts while
it is small, instead of per-row Python. Deduplication keeps the best row
per patient, drug and month with one aggregate over a struct, so each group
is reduced map-side and a hot group never has to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..params import BUCKET_ORDER, DEFAULT_GUIDANCE, NETWORK_REJECTION, TRANSFER_PRIORITIES, ReportParams, as_date
from ..session import written
from .claims import ts_lit
from .common import TOTAL, dsum, top_n


def is_network_rejection(message: Column) -> Column:
    """True when the payer message names the pharmacy-number network reason (any case)."""
    return F.coalesce(F.upper(message).contains(NETWORK_REJECTION), F.lit(False))


def priority_or_unknown() -> Column:
    return F.coalesce(F.col("rx_priority"), F.lit("Unknown"))


def open_unfilled(prepared: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Unpaid scripts dated on or after ``as_of`` minus the horizon, with days open.

    There is no upper date bound and no WAC test. ``days_open`` is the floor
    of elapsed days, so a claim later on the as-of day has -1.
    """
    cut = ts_lit(params.recovery_cutoff)
    day = F.to_date("claim_date")
    begun = (F.col("claim_date") > day.cast("timestamp_ntz")).cast("int")
    days = (F.datediff(F.lit(as_date(params.as_of)), day) - begun).cast("bigint")
    return (prepared.filter((F.col("paid") == 0) & (F.col("claim_date") >= cut))
            .withColumn("days_open", days)
            .withColumn("priority", priority_or_unknown()))


def triage_unfilled(open_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign each open script one bucket.

    A network-rejection message wins and means ``transfer-out``; otherwise the
    rule whose priority equals the row's exactly; otherwise ``other``.
    """
    r = rules.select(F.col("priority").alias("_rule_priority"), F.col("bucket").alias("_rule_bucket"),
                     F.col("guidance").alias("_rule_guidance"))
    joined = open_rows.join(r, open_rows["priority"] == r["_rule_priority"], "left")
    bucket = (F.when(is_network_rejection(F.col("primary_claim_message")), F.lit("transfer-out"))
              .otherwise(F.coalesce(F.col("_rule_bucket"), F.lit("other"))))
    return joined.withColumn("bucket", bucket).withColumn("guidance", F.col("_rule_guidance")).drop(
        "_rule_priority", "_rule_bucket", "_rule_guidance")


def action_queue(triaged: DataFrame) -> DataFrame:
    """Actionable scripts with guidance and their priority group's size and WAC.

    Group figures come from a small per-priority aggregate joined back, not a
    window over all rows, so a priority holding most scripts is not sorted in
    one task. The aggregate is derived, so no size check runs ahead of the
    job: adaptive execution broadcasts it once its real size is measured.
    """
    actionable = triaged.filter(F.col("bucket") == "actionable")
    groups = actionable.groupBy("priority").agg(
        F.count(F.lit(1)).alias("group_scripts"), dsum("wac_price").alias("group_wac"),
        F.max("days_open").alias("_oldest"))
    ranked = groups.withColumn("group_rank", F.row_number().over(
        Window.orderBy(F.col("_oldest").desc(), F.col("priority").asc())).cast("int"))
    out = actionable.join(ranked, "priority").withColumn(
        "guidance", F.coalesce(F.col("guidance"), F.lit(DEFAULT_GUIDANCE)))
    return (out.select("group_rank", "priority", "guidance", "group_scripts", "group_wac", "feed_file", "feed_row",
                       "days_open", "drug", "prescriber_full_name", "rep", "wac_price")
            .orderBy("group_rank", F.col("days_open").desc(), "feed_file", "feed_row"))


def unfilled_kpis(triaged: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Worklist headline: total, actionable, actionable WAC, distinct patients and prescribers.

    With ``approx`` the two distinct counts use HyperLogLog++ sketches
    (relative error about ``rsd``), which merge map-side instead of shuffling
    every distinct name.
    """
    if approx:
        patients = F.approx_count_distinct("patient_full_name", rsd)
        prescribers = F.approx_count_distinct("prescriber_full_name", rsd)
    else:
        patients = F.count_distinct("patient_full_name")
        prescribers = F.count_distinct("prescriber_full_name")
    act = F.col("bucket") == "actionable"
    return triaged.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(act).alias("actionable"),
        dsum(F.when(act, F.col("wac_price"))).alias("actionable_wac"),
        patients.cast("bigint").alias("patients"), prescribers.cast("bigint").alias("prescribers"))


def network_rejections(open_rows: DataFrame) -> DataFrame:
    """Count and WAC of open scripts carrying the network-rejection message."""
    hit = is_network_rejection(F.col("primary_claim_message"))
    return open_rows.agg(F.count_if(hit).alias("scripts"), dsum(F.when(hit, F.col("wac_price"))).alias("wac"))


def _bucket_rank() -> Column:
    return F.coalesce(*[F.when(F.col("bucket") == b, F.lit(i)) for i, b in enumerate(BUCKET_ORDER)], F.lit(99))


def bucket_summary(triaged: DataFrame) -> DataFrame:
    """Scripts (non-null Rx numbers) and WAC per bucket, in report order."""
    return (triaged.groupBy("bucket").agg(F.count("rx_number").alias("scripts"), dsum("wac_price").alias("wac"))
            .orderBy(_bucket_rank(), "bucket"))


def priority_breakdown(triaged: DataFrame) -> DataFrame:
    """Scripts and WAC per bucket and priority."""
    return (triaged.groupBy("bucket", "priority")
            .agg(F.count("rx_number").alias("scripts"), dsum("wac_price").alias("wac"))
            .orderBy("bucket", F.col("scripts").desc(), "priority"))


def unfilled_detail(triaged: DataFrame) -> DataFrame:
    """The worklist without patient names, longest open first."""
    return (triaged.select("days_open", "claim_date", "bucket", "rx_number", "drug", "prescriber_full_name", "npi",
                           "rep", "priority", "primary_claim_message", "wac_price", "feed_file", "feed_row")
            .orderBy(F.col("days_open").desc(), "feed_file", "feed_row"))


DEDUP_KEY = ["patient_full_name", "drug", "month"]


def dedup_unfilled(prepared: DataFrame, key: list[str] = DEDUP_KEY, columns: list[str] | None = None) -> DataFrame:
    """One unpaid script per patient, drug and month: the highest WAC value.

    Null keys form their own group. Ties go to the smallest file, then line.
    The winner is chosen by ``max_by`` over an ordering struct, which Spark
    reduces map-side, so even a group holding a third of all rows costs only
    a partial aggregate per task. Only ``columns`` (default: all) are carried along.
    """
    unpaid = prepared.filter(F.col("paid") == 0)
    columns = columns or unpaid.columns
    rest = [c for c in columns if c not in key]
    rank = F.struct((-F.col("wac_value")).alias("w"), F.col("feed_file").alias("f"), F.col("feed_row").alias("r"))
    best = unpaid.groupBy(*key).agg(F.min_by(F.struct(*rest), rank).alias("_b"))
    return best.select(*key, "_b.*").select(*columns)


def deduplicated_claims(prepared: DataFrame) -> DataFrame:
    """Every paid claim plus the surviving unpaid ones; reversals vanish."""
    return prepared.filter(F.col("paid") > 0).unionByName(dedup_unfilled(prepared))


def reason_rows(prepared: DataFrame, params: ReportParams = ReportParams(), anchor=None) -> DataFrame:
    """Deduplicated unpaid scripts dated on or after ``anchor`` minus the look-back.

    Deduplication runs over all dates first, so a group whose best row is
    older than the cut vanishes entirely. Returns month, claim_date, rx_priority,
    wac_value and priority.
    """
    start = params.lookback_start if anchor is None else anchor
    kept = dedup_unfilled(prepared, columns=["month", "claim_date", "rx_priority", "wac_value"])
    return (kept.filter(F.col("claim_date") >= ts_lit(start))
            .withColumn("priority", priority_or_unknown()))


def counted_by_reason(claims: DataFrame) -> DataFrame:
    """Scripts and WAC value of deduplicated unpaid claims per priority and month, without zero-filling."""
    kept = dedup_unfilled(claims, columns=["month", "rx_priority", "wac_value"]).withColumn("priority", priority_or_unknown())
    return (kept.groupBy("priority", "month").agg(F.count(F.lit(1)).alias("scripts"), dsum("wac_value").alias("wac"))
            .orderBy("month", F.desc("wac"), "priority"))


def unfilled_by_reason(kept: DataFrame) -> DataFrame:
    """Scripts and WAC value per priority and month, zero-filled, with priority totals.

    Zero-filling pairs each priority with each month present; both sides are
    tiny aggregates (priorities x months), joined on a constant key.
    """
    cells = kept.groupBy("priority", "month").agg(F.count(F.lit(1)).alias("scripts"), dsum("wac_value").alias("wac"))
    # The month list comes from the cells themselves (priorities x months rows),
    # so the deduplication upstream runs once.
    cells = cells.withColumn("_months", F.sort_array(F.collect_set("month").over(Window.partitionBy())))
    return zero_fill_grid(cells, "priority", F.col("_months"),
                          {"scripts": "bigint", "wac": TOTAL}, {"total_scripts": "scripts", "total_wac": "wac"}
                          ).orderBy(F.col("total_wac").desc(), "priority", "month")


def reason_sheet(reasons: DataFrame) -> DataFrame:
    """The reason breakdown as users download it: a row per priority, two columns per month, then totals.

    The columns come from the months present, at most a few. The breakdown is stored
    first, so that finding its months doesn't compute it once more.
    """
    reasons = written(reasons, "unfilled_reasons")
    months = [r.month for r in reasons.select("month").distinct().orderBy("month").collect()]

    def of(month: str, measure: str) -> Column:
        return F.sum(F.when(F.col("month") == month, F.col(measure)))

    return reasons.groupBy("priority").agg(
        *[column for m in months for column in (of(m, "scripts").alias(f"{m} Scripts"), of(m, "wac").alias(f"{m} WAC"))],
        F.max("total_scripts").alias("Total Scripts"), F.max("total_wac").alias("Total WAC")).orderBy(F.desc("Total WAC"), "priority")


def zero_fill_grid(cells: DataFrame, key: str, months: Column, measures: dict[str, str],
                   totals: dict[str, str]) -> DataFrame:
    """Expand ``(key, month)`` cells to every month in ``months``, zero-filled, with per-key totals.

    ``months`` is one small array: a scalar subquery, a ``_months`` column
    of the cells, or made from the key. Each key's cells (one per month, so a bounded list) are
    gathered into a map in one aggregate, so no join and no cross product
    of large inputs is planned.
    """
    per_key = cells.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct(*measures)))).alias("_cells"),
        *[F.sum(src).cast(measures[src]).alias(name) for name, src in totals.items()],
        *([F.first("_months").alias("_months")] if "_months" in cells.columns else []))
    grid = per_key.select(key, F.explode(months).alias("month"), "_cells", *totals)
    return grid.select(key, "month", *[F.coalesce(F.col("_cells")[F.col("month")][m], F.lit(0)).cast(t).alias(m)
                                       for m, t in measures.items()], *totals)


def reason_totals(kept: DataFrame) -> DataFrame:
    return kept.groupBy("priority").agg(F.count(F.lit(1)).alias("total_scripts"), dsum("wac_value").alias("total_wac"))


def top_unfilled_reasons(kept: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` priorities with the most deduplicated unpaid WAC value."""
    return top_n(reason_totals(kept), n, F.col("total_wac").desc(), F.col("priority").asc())


def reason_shares(kept: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` priorities by WAC with their percent of all scripts and of all WAC.

    Totals are taken over all priorities before the cut, with a window over
    the per-priority rows (one row per priority).
    """
    totals = reason_totals(kept)
    whole = Window.partitionBy()
    all_s = F.sum("total_scripts").over(whole)
    all_w = F.sum("total_wac").over(whole)
    shares = totals.select(
        "priority", "total_scripts", "total_wac",
        (F.lit(100.0) * F.col("total_scripts") / all_s).alias("pct_scripts"),
        F.when(all_w > 0, F.lit(100.0) * F.col("total_wac").cast("double") / all_w.cast("double"))
        .otherwise(F.lit(0.0)).alias("pct_wac"))
    ranked = shares.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_wac").desc(), F.col("priority").asc())).cast("int"))
    return (ranked.filter(F.col("rank") <= n)
            .select("rank", "priority", "total_scripts", "total_wac", "pct_scripts", "pct_wac").orderBy("rank"))


def at_risk_kpis(kept: DataFrame) -> DataFrame:
    """Scripts and WAC at risk overall, for transfers and for prior-authorization priorities."""
    transfer = F.col("priority").isin(*TRANSFER_PRIORITIES)
    pa = F.col("priority").rlike(r"PA( |$)")
    return kept.agg(
        F.count(F.lit(1)).alias("scripts"), dsum("wac_value").alias("wac"),
        F.count_if(transfer).alias("transfer_scripts"), dsum(F.when(transfer, F.col("wac_value"))).alias("transfer_wac"),
        F.count_if(pa).alias("pa_scripts"), dsum(F.when(pa, F.col("wac_value"))).alias("pa_wac"))


def reason_month_matrix(prepared: DataFrame) -> DataFrame:
    """Unpaid scripts and WAC value per priority and month over all history, with the month share."""
    unpaid = prepared.filter(F.col("paid") == 0).withColumn("priority", priority_or_unknown())
    cells = unpaid.groupBy("priority", "month").agg(F.count(F.lit(1)).alias("scripts"), dsum("wac_value").alias("wac"))
    month_total = F.sum("wac").over(Window.partitionBy("month"))
    return (cells.withColumn("share", F.when(month_total > 0, F.lit(100.0) * F.col("wac").cast("double")
                                             / month_total.cast("double")).otherwise(F.lit(0.0)))
            .orderBy("month", F.col("wac").desc(), "priority"))


def message_key(message: Column) -> Column:
    """A payer message without regard to case and edge spaces; every network rejection is one message."""
    key = F.upper(F.regexp_replace(message, r"(?U)^\s+|\s+$", ""))
    return F.when(key.contains(NETWORK_REJECTION), F.lit(NETWORK_REJECTION)).otherwise(key)


def rejection_trend(prepared: DataFrame) -> DataFrame:
    """Weekly unpaid scripts and WAC price per payer message (Monday weeks)."""
    msgs = prepared.filter((F.col("paid") == 0) & F.col("primary_claim_message").isNotNull())
    key = message_key(F.col("primary_claim_message"))
    day = F.to_date("claim_date")
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    return (msgs.groupBy(week.alias("week"), key.alias("message_key"))
            .agg(F.count(F.lit(1)).alias("scripts"), dsum("wac_price").alias("wac"))
            .orderBy("week", F.col("scripts").desc(), "message_key"))


def console_reason_rows(lines: DataFrame, months: int = 3) -> DataFrame:
    """Console variant: strict-date lines, dedup on the drug as landed, anchored on the latest claim.

    The anchor is a scalar subquery (one value), so no join is needed.
    """
    valid = lines.filter(F.col("claim_date").isNotNull())
    unpaid = valid.filter(F.col("paid") == 0)
    rank = F.struct((-F.col("wac_value")).alias("w"), F.col("feed_file").alias("f"), F.col("feed_row").alias("r"))
    best = (unpaid.groupBy("patient_full_name", "dispensed_drug", "month")
            .agg(F.min_by(F.struct("claim_date", "wac_value", "rx_priority"), rank).alias("b"))
            .select("b.*"))
    start = valid.select(F.add_months(F.to_date(F.max("claim_date")), -months).cast("timestamp_ntz")).scalar()
    return best.filter(F.col("claim_date") >= start).withColumn("priority", priority_or_unknown())


def console_unfilled_by_reason(lines: DataFrame, months: int = 3) -> DataFrame:
    kept = console_reason_rows(lines, months)
    return reason_totals(kept).orderBy(F.col("total_wac").desc(), "priority")


def console_monthly_summary(lines: DataFrame) -> DataFrame:
    """Month-by-month cash, program cost, spread and unpaid WAC over all strict-date lines, plus TOTAL."""
    valid = lines.filter(F.col("claim_date").isNotNull())
    paid = F.col("paid") > 0
    zero = F.lit(0)
    months = valid.groupBy("month").agg(
        dsum(F.when(paid, F.col("paid")).otherwise(zero)).alias("paid_total"),
        dsum(F.when(paid, F.col("program_cost")).otherwise(zero)).alias("program_cost"),
        dsum(F.when(F.col("paid") == 0, F.col("wac_value")).otherwise(zero)).alias("unfilled_wac"),
    ).withColumn("spread", (F.col("paid_total") - F.col("program_cost")).cast(TOTAL))
    cols = ["paid_total", "program_cost", "spread", "unfilled_wac"]
    tot = months.agg(*[dsum(c).alias(c) for c in cols]).select(F.lit("TOTAL").alias("month"), *cols)
    rejected = lines.select(F.count_if(F.col("claim_date").isNull())).scalar()
    out = months.select("month", *cols).withColumn("_last", F.lit(0)).unionByName(tot.withColumn("_last", F.lit(1)))
    return out.withColumn("rejected_lines", rejected).orderBy("_last", "month").drop("_last")
