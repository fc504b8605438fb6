"""Stored tables hold what their jobs compute, and running a job again changes nothing."""

from __future__ import annotations

import os
import re

import pytest

from rxledger.operators import providers as P
from rxledger.plans import claims, infusions, providers, unfilled

from rxledger.session import scratch_path
from rxledger.sources.tables import read_table

from .compare import rows_equal


def test_stored_registry_is_refreshed_and_searched_without_a_shuffle_of_its_own(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    P.store_registry(read_table(spark, base, "provider_registry"), "registry_first", scratch_path(spark, "registry"))
    second = providers.refresh_stored_registry(spark, base, "registry_first", "registry_second", scratch_path(spark, "registry"))
    third = providers.refresh_stored_registry(spark, base, "registry_second", "registry_third", scratch_path(spark, "registry"))
    want = providers.registry_refresh(spark, base).collect()
    for table in (second, third):
        ok, why = rows_equal(table.collect(), want)
        assert want and ok, why
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a large roster
    try:
        roster = providers.prepared_roster(spark, base)
        for found in (P.locate_providers(roster, second, read_table(spark, base, "zip_centroids")),
                      P.refresh_registry(roster, second, providers.registry_flatten(spark, base))):
            plan = found._jdf.queryExecution().executedPlan().toString()
            stored_npis = re.findall(r"registry_second\[npi(#\d+)", plan)
            assert stored_npis and not any(f"hashpartitioning(npi{npi}," in plan for npi in stored_npis), plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
