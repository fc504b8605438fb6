"""A replay-safe sink for keyed streaming results.

Each micro-batch writes its rows into its own ``batch_id`` partition with
dynamic partition overwrite. If a batch is replayed after a failure (the
checkpoint records it as started but not committed), its partition is
rewritten instead of appended to, so nothing is ever counted twice. The
current value of a key is the row from the highest batch that touched it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sources.storage import exists


def source_path(path: str) -> str:
    """A path a file-stream source accepts: a folder as is, a single file as a pattern matching only it."""
    if os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    folder, name = os.path.split(path)
    return os.path.join(folder, f"[{name[0]}]{name[1:]}")


class ChangeLog:
    """Per-batch partitions of updated rows, reduced to current rows on read.

    With ``by``, the batches lie inside partitions of those columns.
    """

    def __init__(self, path: str, key: list[str], by: tuple[str, ...] = ()):
        self.path = path
        self.key = key
        self.by = by

    def write(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.by, "batch_id").parquet(self.path))

    def read_all(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """All rows written so far, with their ``batch_id``; none for an empty stream."""
        schema = StructType([*schema, StructField("batch_id", LongType())])
        if not exists(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path)

    def current(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The latest row per key over all committed batches."""
        values = [c for c in schema.names if c not in self.key]
        latest = self.read_all(spark, schema).groupBy(*self.key).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*self.key, "_v.*")
