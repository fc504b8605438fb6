"""The persistent tables of current claims and of their history, kept by applying extracts one at a time.

Each application writes a new numbered snapshot folder and never rewrites
the snapshot it reads, so a stop at any point leaves the last complete
snapshot intact; re-running the same application writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import claims as C
from ..operators import history as H
from ..sources.storage import exists, subfolders


def _snapshots(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete snapshots, oldest first."""
    return sorted(int(d[2:]) for d in subfolders(spark, root) if d.startswith("v=") and exists(spark, f"{root}/{d}/_SUCCESS"))


def latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete snapshot of the table, or None."""
    done = _snapshots(spark, root)
    return spark.read.parquet(f"{root}/v={done[-1]}") if done else None


def apply_extract(spark: SparkSession, root: str, raw_lines: DataFrame) -> int:
    """Upsert the prepared lines of ``raw_lines`` and write the next snapshot; returns its number."""
    return _write_next(spark, root, C.merge_current_state(latest(spark, root), C.prepare_claims(raw_lines)))


def apply_to_history(spark: SparkSession, root: str, raw_lines: DataFrame) -> int:
    """Put the versions in ``raw_lines`` in their place in the history table under ``root``; returns the snapshot's number."""
    return _write_next(spark, root, H.merge_history(latest(spark, root), C.prepare_claims(raw_lines)))


def _write_next(spark: SparkSession, root: str, merged: DataFrame) -> int:
    version = max(_snapshots(spark, root), default=0) + 1
    merged.write.mode("overwrite").parquet(f"{root}/v={version}")
    return version


def current_claims(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of the table under ``root``."""
    return C.current_state_rows(latest(spark, root))
