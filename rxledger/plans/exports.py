"""Filter choice lists and written report exports."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators import claims as C
from ..operators import revenue as R
from ..operators import unfilled as U
from ..operators.access import drop_identifiers
from ..operators.facets import facet_values as facet_table
from ..params import DEFAULTS, ReportParams
from ..session import scratch_path
from ..sources import sinks
from ..sources.storage import remove_folder
from . import claims, remittances, unfilled
from .claims import windowed_claims
from .remittances import prepared_remittances, prepared_tracker

# The files that the report pages offer, with the column that their totals sum.
DOWNLOADS = {
    "unfilled_detail": "wac_price", "revenue_by_rep": "total", "revenue_by_drug": "total", "revenue_by_prescriber": "total",
    "claims_export_deidentified": "paid", "monthly_financials": "paid_total", "remittance_detail": "revenue",
    "unfilled_by_reason": "Total WAC",
}


def facet_values(spark: SparkSession, base: str) -> DataFrame:
    """Reps of the window, remittance doctors, months and drugs, and tracker statuses."""
    remits = prepared_remittances(spark, base)
    return facet_table([
        (windowed_claims(spark, base), {"rep": "rep"}),
        (remits, {"doctor": "doctor", "month": "month", "drug": "drug"}),
        (prepared_tracker(spark, base), {"status": "status"}),
    ], omit_empty=("status",))


def write_bundle(spark: SparkSession, base: str, folder: str) -> dict[str, str]:
    """Write the revenue report bundle of the default window into ``folder``.

    The windowed claims are written once, without patient columns and outside
    the bundle, and all four reports are computed from that copy. It is deleted
    when the reports are written.
    """
    shared = scratch_path(spark, "window_input")
    drop_identifiers(windowed_claims(spark, base)).write.parquet(shared)
    window = spark.read.parquet(shared)
    reports = {
        "revenue_by_rep": R.revenue_by_rep(window, None),
        "revenue_by_drug": R.revenue_by_drug(window, None),
        "revenue_by_prescriber": R.revenue_by_prescriber(window, None),
        "claims_export_deidentified": R.claims_export(window, DEFAULTS),
    }
    paths = sinks.write_report_bundle(reports, folder, DEFAULTS.window.label)
    remove_folder(spark, shared)
    return paths


def write_claims_export(spark: SparkSession, base: str, folder: str) -> None:
    """Write the claims of the default window, without patient columns, as a headered CSV folder."""
    sinks.write_report_csv(R.claims_export(windowed_claims(spark, base), DEFAULTS), folder, claim_level=True)


def report_bundle_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the bundle to a new folder under the checkpoint root; one row per dataset with its rows."""
    paths = write_bundle(spark, base, scratch_path(spark, "report_bundle"))
    return sinks.written_counts(spark, paths)


def write_downloads(spark: SparkSession, base: str, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """Write every file that the report pages offer into ``folder``, each as a headered CSV dataset.

    Unless ``params`` names a stored claims table, the claims are prepared once for all
    reports and that copy is deleted afterwards. Returns one row per file with its rows,
    header and total, read back from it.
    """
    own = None if params.claims_table else scratch_path(spark, "claims_for_downloads")
    if own:
        C.write_prepared_claims(claims.prepared_claims(spark, base, params), own, mode="errorifexists")
        params = replace(params, claims_table=own)
    reasons = U.reason_sheet(unfilled.unfilled_by_reason(spark, base, params))
    reports = {
        "unfilled_detail": unfilled.unfilled_detail(spark, base, params),
        "revenue_by_rep": sinks.labelled(claims.revenue_by_rep(spark, base, params), params.window.label),
        "revenue_by_drug": sinks.labelled(claims.revenue_by_drug(spark, base, params), params.window.label),
        "revenue_by_prescriber": sinks.labelled(claims.revenue_by_prescriber(spark, base, params), params.window.label),
        "claims_export_deidentified": claims.claims_export_deidentified(spark, base, params),
        "monthly_financials": claims.monthly_financials(spark, base, params),
        "remittance_detail": remittances.remittance_detail(spark, base),
        "unfilled_by_reason": sinks.format_report(reasons, money=tuple(c for c in reasons.columns if c.endswith(" WAC"))),
    }
    for name, report in reports.items():
        sinks.write_report_csv(report, f"{folder}/{name}", claim_level=True)
    if own:
        remove_folder(spark, own)
    return reduce(DataFrame.unionByName, [sinks.written_report(spark, name, f"{folder}/{name}", amount) for name, amount in DOWNLOADS.items()])


def report_downloads(spark: SparkSession, base: str) -> DataFrame:
    """Write all downloads to a new folder under the checkpoint root; one row per file."""
    return write_downloads(spark, base, scratch_path(spark, "downloads"))
