"""Prescriber roster, registry lookups and the map layers.

Claims are always aggregated per NPI or ZIP before they meet the roster or
the registry, so the joins here run between small per-key tables. Lookup
tables (centroids) are broadcast only after their size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import integer_text, strip_ws, zip5
from .common import TOTAL, dsum


# Files of a stored registry: tens of millions of providers stay well under a gigabyte in each.
REGISTRY_BUCKETS = 64


def roster_npi_column(columns: list[str]) -> str | None:
    """The roster's NPI column: the first whose name contains ``npi`` (any case)."""
    return next((c for c in columns if "npi" in c.lower()), None)


def prepare_roster(raw: DataFrame) -> DataFrame:
    """Roster rows (repeats kept) with the NPI as integer text.

    The NPI column is found by name; a roster without one gets a null NPI,
    so every prescriber shows as having no scripts.
    """
    npi_col = roster_npi_column(raw.columns)
    npi = integer_text(npi_col) if npi_col else F.lit(None).cast("string")
    cols = {c: (F.col(c) if c in raw.columns else F.lit(None).cast("string"))
            for c in ("doctor_name", "bizdev", "pcc", "specialty")}
    return raw.select(cols["doctor_name"].alias("doctor_name"), npi.alias("npi"), cols["bizdev"].alias("bizdev"),
                      cols["pcc"].alias("pcc"), cols["specialty"].alias("specialty"))


def scripts_by_npi(windowed: DataFrame) -> DataFrame:
    """Scripts (non-null Rx numbers) and paid revenue per prescriber NPI."""
    return (windowed.filter(F.col("npi").isNotNull()).groupBy("npi")
            .agg(F.count("rx_number").alias("scripts"), dsum("paid").alias("revenue")))


def roster_activity(roster: DataFrame, by_npi: DataFrame) -> DataFrame:
    """Every roster row with its window scripts and revenue (0 when none) and status."""
    joined = roster.join(by_npi, "npi", "left")
    return joined.select(
        "doctor_name", "npi", "bizdev", "pcc", "specialty",
        F.coalesce("scripts", F.lit(0)).cast("bigint").alias("scripts"),
        F.coalesce("revenue", F.lit(0)).cast(TOTAL).alias("revenue"),
    ).withColumn("status", F.when(F.col("scripts") > 0, F.lit("Active")).otherwise(F.lit("No Scripts")))


def onboarding_kpis(activity: DataFrame) -> DataFrame:
    """Distinct onboarded names, active rows and inactive rows."""
    return activity.agg(F.count_distinct("doctor_name").alias("doctors"),
                        F.count_if(F.col("status") == "Active").alias("active"),
                        F.count_if(F.col("status") == "No Scripts").alias("inactive"))


def roster_gaps(roster: DataFrame, registry: DataFrame, windowed: DataFrame) -> DataFrame:
    """What keeps prescribers off the roster or the map, largest revenue first.

    ``not_on_roster``: an NPI with scripts that no roster row has. ``not_in_registry``: a roster NPI
    without a registry entry. ``no_npi``: a doctor without an NPI in any roster row; spellings that
    differ in case or edge spaces are one doctor. The name is the smallest spelling.
    """
    by_npi = windowed.where("npi is not null").groupBy("npi").agg(
        F.count("rx_number").alias("scripts"), dsum("paid").alias("revenue"), F.min("prescriber_full_name").alias("doctor_name"))
    listed = roster.where("npi is not null").groupBy("npi").agg(F.min("doctor_name").alias("doctor_name"))
    unlisted = by_npi.join(listed.select("npi"), "npi", "left_anti").select(F.lit("not_on_roster").alias("gap"), "npi", "doctor_name")
    unlocated = listed.join(registry.select("npi"), "npi", "left_anti").select(F.lit("not_in_registry").alias("gap"), "npi", "doctor_name")
    nameless = roster.groupBy(F.lower(strip_ws("doctor_name"))).agg(F.min("doctor_name").alias("doctor_name"), F.max("npi").alias("npi")).where(
        "npi is null").select(F.lit("no_npi").alias("gap"), "npi", "doctor_name")
    gaps = unlisted.unionByName(unlocated).unionByName(nameless)
    return (gaps.join(by_npi.drop("doctor_name"), "npi", "left")
            .select("gap", "npi", "doctor_name", F.coalesce("scripts", F.lit(0)).cast("bigint").alias("scripts"),
                    F.coalesce("revenue", F.lit(0)).cast(TOTAL).alias("revenue"))
            .orderBy(F.desc("revenue"), "gap", "npi", "doctor_name"))


def prescribers_per_rep(roster: DataFrame, key: str = "pcc") -> DataFrame:
    """Distinct prescriber names per coordinator (or business developer), most first."""
    return (roster.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count_distinct("doctor_name").alias("doctors"))
            .orderBy(F.col("doctors").desc(), key))


def locate_providers(roster: DataFrame, registry: DataFrame, centroids: DataFrame) -> DataFrame:
    """Registry details and map position of each distinct roster NPI the registry knows."""
    known = registry.join(roster.select("npi"), "npi", "left_semi")
    pts = centroids.select(F.col("postal_code").alias("_zip5"), "latitude", "longitude")
    return (known.withColumn("_zip5", zip5("zip")).join(pts, "_zip5")
            .select("npi", "name", "address", "city", "state", "zip", "latitude", "longitude"))


def roster_detail(activity: DataFrame, located: DataFrame) -> DataFrame:
    """Named roster rows with their registry location, most scripts first."""
    place = F.btrim(F.concat(F.coalesce("city", F.lit("")), F.lit(", "), F.coalesce("state", F.lit(""))), F.lit(", "))
    loc = located.select("npi", place.alias("npi_location"))
    return (activity.filter(F.col("doctor_name").isNotNull()).join(loc, "npi", "left")
            .select("doctor_name", "npi", F.coalesce("npi_location", F.lit("")).alias("npi_location"), "specialty",
                    "pcc", "scripts", "revenue", "status")
            .orderBy(F.col("scripts").desc(), "doctor_name", "npi"))


def providers_by_zip(located: DataFrame, by_npi: DataFrame, max_names: int = 5) -> DataFrame:
    """Per ZIP: providers, scripts, revenue, place of the smallest NPI, first names and activity.

    The first names come from a per-ZIP top-``max_names`` by NPI, which Spark
    plans as a group limit applied before the shuffle, so no ZIP's full
    provider list is ever gathered in one task.
    """
    rows = located.join(by_npi, "npi", "left").select(
        "npi", "name", "zip", "city", "state", "latitude", "longitude",
        F.coalesce("scripts", F.lit(0)).cast("bigint").alias("scripts"),
        F.coalesce("revenue", F.lit(0)).cast(TOTAL).alias("revenue"))
    agg = rows.groupBy("zip").agg(
        F.count(F.lit(1)).alias("providers"), F.sum("scripts").cast("bigint").alias("scripts"),
        dsum("revenue").alias("revenue"),
        F.min_by(F.struct("city", "state", "latitude", "longitude"), F.col("npi")).alias("_p"))
    first = (rows.withColumn("_rn", F.row_number().over(Window.partitionBy("zip").orderBy("npi")))
             .filter(F.col("_rn") <= max_names)
             .groupBy("zip").agg(F.sort_array(F.collect_list(F.struct("npi", "name"))).alias("_n")))
    return (agg.join(first, "zip")
            .select("zip", "providers", "scripts", "revenue", "_p.city", "_p.state", "_p.latitude", "_p.longitude",
                    F.transform("_n", lambda s: s["name"]).alias("names"),
                    (F.col("providers") > max_names).alias("more"), (F.col("scripts") > 0).alias("active"),
                    (F.col("providers") + F.col("scripts")).alias("weight"))
            .orderBy("zip"))


def patients_by_zip(windowed: DataFrame, centroids: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per locatable prescriber ZIP: distinct patients, claims, first city and state, coordinates.

    "First" means the smallest (file, line) among rows where the value is
    present. With ``approx`` the patient count is a HyperLogLog++ estimate.
    """
    order = F.struct("feed_file", "feed_row")
    patients = (F.approx_count_distinct("patient_full_name", rsd) if approx
                else F.count_distinct("patient_full_name"))
    agg = windowed.filter(F.col("zip").isNotNull()).groupBy("zip").agg(
        patients.cast("bigint").alias("patients"), F.count("rx_number").alias("claims"),
        F.min_by("prescriber_city", F.when(F.col("prescriber_city").isNotNull(), order)).alias("city"),
        F.min_by("prescriber_state", F.when(F.col("prescriber_state").isNotNull(), order)).alias("state"))
    pts = centroids.select(F.col("postal_code").alias("zip"), "latitude", "longitude")
    return agg.join(pts, "zip").orderBy("zip")


def coverage_totals(providers: DataFrame, patients: DataFrame) -> DataFrame:
    """Totals of the two map layers in one row.

    Both inputs are per-ZIP aggregates; each is reduced to one row and the
    two rows are put side by side with scalar subqueries.
    """
    p = providers.select(F.coalesce(F.sum("providers"), F.lit(0)).cast("bigint").alias("providers"),
                         F.coalesce(F.sum("scripts"), F.lit(0)).cast("bigint").alias("scripts"),
                         dsum("revenue").alias("revenue"))
    q = patients.agg(F.coalesce(F.sum("patients"), F.lit(0)).cast("bigint").alias("patients"),
                     F.count(F.lit(1)).alias("zips"), F.count_distinct("state").alias("states"))
    return p.select("providers", "scripts", "revenue", q.select("patients").scalar().alias("patients"),
                    q.select("zips").scalar().alias("zips"), q.select("states").scalar().alias("states"))


def geocode_rows(df: DataFrame, centroids: DataFrame, zip_col: str = "zip") -> DataFrame:
    """Add latitude and longitude by ZIP; null ZIPs drop out, unknown ZIPs get null coordinates."""
    pts = centroids.select(F.col("postal_code").alias("_zip"), "latitude", "longitude")
    return df.filter(F.col(zip_col).isNotNull()).join(pts, F.col(zip_col) == F.col("_zip"), "left").drop("_zip")


# ------------------------------------------------------------------ registry

def _answers(responses: DataFrame) -> DataFrame:
    """Landed lookups with their first provider, or the reason why there is none.

    Bodies are read as variants, so a field that changes its type still counts where its
    value is clear: a result count may be text, a postal code a number.
    """
    body = responses.select(integer_text("npi").alias("npi"), "fetched_at", "body", F.try_parse_json("body").alias("v"))

    def field(path: str, kind: str = "string") -> Column:
        return F.try_variant_get("v", f"$.{path}", kind)

    def missing(path: str) -> Column:
        return F.coalesce(F.is_variant_null(field(path, "variant")), F.lit(True)) | field(path, "variant").isNull()

    def text(path: str) -> Column:
        return F.coalesce(field(path), F.lit(""))

    first, address = "results[0]", "results[0].addresses[0]"
    reason = (F.when(F.col("v").isNull() | ~F.schema_of_variant("v").startswith("OBJECT"), "unreadable")
              .when(~F.coalesce(field("result_count", "double") > 0, F.lit(False)) | missing(first), "no_result")
              .when(missing(address), "no_address"))
    joined = F.concat(text(f"{first}.basic.last_name"), F.lit(", "), text(f"{first}.basic.first_name"))
    name = F.when(text(f"{first}.basic.name") != "", text(f"{first}.basic.name")).otherwise(joined)
    return body.select(
        "npi", "fetched_at", "body", reason.alias("reason"), F.btrim(name, F.lit(", ")).alias("name"), text(f"{address}.address_1").alias("address"),
        text(f"{address}.city").alias("city"), text(f"{address}.state").alias("state"), F.coalesce(zip5(field(f"{address}.postal_code")), F.lit("")).alias("zip"))


def flatten_registry_responses(responses: DataFrame) -> DataFrame:
    """One provider row per NPI from landed lookup bodies.

    A body counts when it parses, reports results and its first result has
    an address; per NPI the latest counting body wins (ties: smallest body
    text). Absent fields become empty text; the ZIP is cut to five.
    """
    rows = _answers(responses).where("reason is null and npi is not null")
    rank = F.struct((-F.unix_micros(F.col("fetched_at").cast("timestamp"))).alias("t"), F.col("body").alias("b"))
    best = rows.groupBy("npi").agg(
        F.min_by(F.struct("name", "address", "city", "state", "zip", "fetched_at"), rank).alias("w"))
    return best.select("npi", "w.*")


def registry_lookup_faults(responses: DataFrame) -> DataFrame:
    """Distinct lookups that give no provider, with the reason and whether another one for the NPI does (resolved).

    ``unreadable`` bodies are no complete JSON object; ``no_result`` and ``no_address`` name what is missing.
    """
    answers = _answers(responses)
    solved = answers.where("reason is null and npi is not null").select("npi").distinct().withColumn("resolved", F.lit(True))
    faults = answers.where("reason is not null").select("npi", "fetched_at", "body", "reason").distinct()
    return faults.join(solved, "npi", "left").withColumn("resolved", F.coalesce("resolved", F.lit(False))).orderBy("npi", "fetched_at", "body")


def refresh_registry(roster: DataFrame, registry: DataFrame, flattened: DataFrame) -> DataFrame:
    """Insert-only merge: the registry plus resolved rows for roster NPIs it lacks.

    Existing rows never change and unresolved NPIs stay pending, so running
    it again on its own output adds nothing.
    """
    pending = roster.select("npi").join(registry.select("npi"), "npi", "left_anti")
    new_rows = flattened.join(pending, "npi", "left_semi").select("npi", "name", "address", "city", "state", "zip")
    return registry.select("npi", "name", "address", "city", "state", "zip").unionByName(new_rows)


def store_registry(registry: DataFrame, table: str, path: str, buckets: int = REGISTRY_BUCKETS) -> DataFrame:
    """Store a registry snapshot in the new folder ``path`` as the new catalog table ``table``, and return that table.

    It is bucketed by NPI with one file each, so refreshes and lookups by NPI
    never shuffle the registry, only the few providers they ask for.
    """
    (registry.repartition(buckets, "npi").write.mode("errorifexists").format("parquet").option("path", path)
     .bucketBy(buckets, "npi").sortBy("npi").saveAsTable(table))
    return registry.sparkSession.table(table)
