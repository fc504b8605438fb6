"""Landed feed tables and their declared schemas.

Feeds are read with a declared schema, never inferred: a ZIP column inferred
as a number loses its leading zero, and a drifting feed must not change the
types downstream jobs see. Text columns stay text until the prepare jobs type
them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, TS, D, B = T.StringType(), T.LongType(), T.TimestampNTZType(), T.DoubleType(), T.BooleanType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RAW_CLAIMS = _schema(
    ("feed_file", S), ("feed_row", L), ("extracted_at", TS), ("created_on", S), ("rx_number", S),
    ("patient_full_name", S), ("dispensed_drug", S), ("marketer_name", S), ("biz_dev_name", S),
    ("prescriber_full_name", S), ("prescriber_npi", S), ("prescriber_zip_code", S),
    ("prescriber_city", S), ("prescriber_state", S), ("inventory_group", S), ("total_price_paid", S),
    ("wac_price", S), ("wac_value", S), ("program_value", S), ("program_price", S), ("infusions", S),
    ("rx_priority", S), ("primary_claim_message", S), ("primary_claim_status", S), ("patient_phone", S),
    ("patient_email", S), ("patient_address", S), ("mrn", S), ("payer_name", S), ("payer_bin", S),
    ("payer_pcn", S), ("payer_group", S), ("ndc", S), ("dispensed_quantity", S), ("days_supply", S),
    ("refill_number", S), ("pharmacy_site", S),
)

RAW_LEDGER = _schema(
    ("source_workbook", S), ("sheet_row", L), ("patient", S), ("service_date", S), ("paid_date", TS),
    ("reimbursement", S), ("number_of_infusions", S), ("sprx_paid", S),
)

RAW_REMITTANCES = _schema(
    ("source_workbook", S), ("sheet_row", L), ("prescriber_full_name_last_then_first", S),
    ("dispensed_item_name", S), ("dispensed_item_inventory_group", S), ("date_filled", TS),
    ("dispensed_quantity", S), ("acquisition_cost", S), ("primary_remit_amount", S),
    ("secondary_remit_amount", S), ("patient_paid_amount", S), ("net_profit", S),
)

RAW_TRACKER = _schema(
    ("source_workbook", S), ("sheet_row", L), ("entry_date", TS), ("patient_name", S), ("phone_number", S),
    ("patient_dob", S), ("medication", S), ("telehealth_date", S), ("insurance_type", S), ("provider", S),
    ("pharmacy", S), ("status", S), ("tracking_number", S), ("pa_key", S), ("pa_dates", S),
    ("team_notes", S), ("copay_card", S),
)

RAW_ROSTER = _schema(("doctor_name", S), ("npi", S), ("bizdev", S), ("pcc", S), ("specialty", S))

REGISTRY = _schema(("npi", S), ("name", S), ("address", S), ("city", S), ("state", S), ("zip", S))

RAW_RESPONSES = _schema(("npi", S), ("fetched_at", TS), ("body", S))

ZIP_CENTROIDS = _schema(("postal_code", S), ("latitude", D), ("longitude", D))

PRINCIPALS = _schema(
    ("email", S), ("role", S), ("name", S), ("bizdev_name", S), ("doctors", T.ArrayType(S)),
    ("remittance_doctors", T.ArrayType(S)), ("remittance_admin", B),
)

PRIORITY_RULES = _schema(("priority", S), ("bucket", S), ("guidance", S))

CREDIT_OVERRIDES = _schema(("prescriber", S), ("rep", S))

RAW_DRUG_SPEND = _schema(
    ("spend_row_id", L), ("prscrbr_npi", S), ("brnd_name", S), ("gnrc_name", S), ("tot_clms", S),
    ("tot_benes", S), ("tot_drug_cst", S), ("tot_30day_fills", S), ("year", S),
)

LANDED_FILES = _schema(("file_name", S), ("landed_at", T.TimestampNTZType()), ("content", T.BinaryType()))

SCHEMAS = {
    "landed_files": LANDED_FILES,
    "rx_claims": RAW_CLAIMS,
    "infusion_ledger": RAW_LEDGER,
    "remittances": RAW_REMITTANCES,
    "onboarding_tracker": RAW_TRACKER,
    "prescriber_roster": RAW_ROSTER,
    "provider_registry": REGISTRY,
    "registry_responses": RAW_RESPONSES,
    "zip_centroids": ZIP_CENTROIDS,
    "principals": PRINCIPALS,
    "priority_rules": PRIORITY_RULES,
    "credit_overrides": CREDIT_OVERRIDES,
    "drug_spend": RAW_DRUG_SPEND,
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read landed table ``name`` from folder ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
