"""Roster, registry, map and drug-spend jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import drug_spend as D
from ..operators import providers as P
from ..sources.files import read_registry_json, read_roster_csv
from ..sources.tables import read_table


def prepared_roster(spark: SparkSession, base: str) -> DataFrame:
    return P.prepare_roster(read_table(spark, base, "prescriber_roster"))


def _by_npi(spark: SparkSession, base: str) -> DataFrame:
    from .claims import windowed_claims

    return P.scripts_by_npi(windowed_claims(spark, base))


def _activity(spark: SparkSession, base: str) -> DataFrame:
    return P.roster_activity(prepared_roster(spark, base), _by_npi(spark, base))


def _located(spark: SparkSession, base: str) -> DataFrame:
    return P.locate_providers(prepared_roster(spark, base), read_table(spark, base, "provider_registry"),
                              read_table(spark, base, "zip_centroids"))


def _patients(spark: SparkSession, base: str, approx: bool = False) -> DataFrame:
    from .claims import windowed_claims

    return P.patients_by_zip(windowed_claims(spark, base), read_table(spark, base, "zip_centroids"), approx=approx)


def roster_prepare(spark: SparkSession, base: str) -> DataFrame:
    """The roster with NPIs normalized for joining."""
    return prepared_roster(spark, base)


def scripts_by_npi(spark: SparkSession, base: str) -> DataFrame:
    return _by_npi(spark, base)


def roster_activity(spark: SparkSession, base: str) -> DataFrame:
    return _activity(spark, base)


def onboarding_kpis(spark: SparkSession, base: str) -> DataFrame:
    return P.onboarding_kpis(_activity(spark, base))


def prescribers_per_rep(spark: SparkSession, base: str) -> DataFrame:
    return P.prescribers_per_rep(prepared_roster(spark, base), "pcc")


def locate_providers(spark: SparkSession, base: str) -> DataFrame:
    return _located(spark, base)


def roster_detail(spark: SparkSession, base: str) -> DataFrame:
    return P.roster_detail(_activity(spark, base), _located(spark, base))


def providers_by_zip(spark: SparkSession, base: str) -> DataFrame:
    return P.providers_by_zip(_located(spark, base), _by_npi(spark, base))


def patients_by_zip(spark: SparkSession, base: str) -> DataFrame:
    return _patients(spark, base)


def patients_by_zip_approx(spark: SparkSession, base: str) -> DataFrame:
    return _patients(spark, base, approx=True).select("zip", "patients", "claims", "latitude", "longitude")


def coverage_totals(spark: SparkSession, base: str) -> DataFrame:
    return P.coverage_totals(providers_by_zip(spark, base), _patients(spark, base))


def geocode_claims(spark: SparkSession, base: str) -> DataFrame:
    from .claims import windowed_claims

    return P.geocode_rows(windowed_claims(spark, base), read_table(spark, base, "zip_centroids")).select(
        "feed_file", "feed_row", "zip", "latitude", "longitude")


def registry_flatten(spark: SparkSession, base: str) -> DataFrame:
    return P.flatten_registry_responses(read_table(spark, base, "registry_responses"))


def registry_lookup_faults(spark: SparkSession, base: str) -> DataFrame:
    """Landed lookups that give no provider, to repeat them."""
    return P.registry_lookup_faults(read_table(spark, base, "registry_responses"))


def refresh_stored_registry(spark: SparkSession, base: str, current: str, new: str, path: str) -> DataFrame:
    """Refresh the stored registry table ``current`` from the landed lookups into the next snapshot, table ``new`` in folder ``path``."""
    return P.store_registry(P.refresh_registry(prepared_roster(spark, base), spark.table(current), registry_flatten(spark, base)), new, path)


def registry_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The provider cache plus newly resolved roster NPIs; existing rows unchanged."""
    return P.refresh_registry(prepared_roster(spark, base), read_table(spark, base, "provider_registry"),
                              registry_flatten(spark, base))


def gaps_from_files(spark: SparkSession, base: str, roster_csv: str, registry_cache: str) -> DataFrame:
    """Roster gaps (see :func:`rxledger.operators.providers.roster_gaps`) from a landed roster file and the registry's cache files.

    The cache is filled from the landed lookups first; a missing cache counts as empty.
    """
    from .claims import windowed_claims

    roster = P.prepare_roster(read_roster_csv(spark, roster_csv))
    registry = P.refresh_registry(roster, read_registry_json(spark, registry_cache), registry_flatten(spark, base))
    return P.roster_gaps(roster, registry, windowed_claims(spark, base))


def drug_spend_convert(spark: SparkSession, base: str) -> DataFrame:
    return D.convert_drug_spend(read_table(spark, base, "drug_spend")).select(
        "spend_row_id", "prscrbr_npi", "brnd_name", "gnrc_name", "year", "tot_clms", "tot_benes", "tot_drug_cst",
        "tot_30day_fills", "cost_per_claim", "cost_per_bene")


def prescriber_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Prescriber spellings from claims, remittances and roster grouped into identities."""
    from ..operators.identity import identity_clusters
    from .claims import prepared_claims
    from .remittances import prepared_remittances

    names = (prepared_claims(spark, base).select(F.col("prescriber_full_name").alias("name"))
             .unionByName(prepared_remittances(spark, base).select(F.col("doctor").alias("name")))
             .unionByName(prepared_roster(spark, base).select(F.col("doctor_name").alias("name"))))
    return identity_clusters(names)
