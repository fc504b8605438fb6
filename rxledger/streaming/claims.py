"""Streaming claim jobs: incremental load and live aggregates.

Extract files are read as a file stream with the declared all-text schema.
Progress lives in the checkpoint folder, so a restarted job resumes where it
stopped; late lines are accepted whenever they arrive (no watermark), and
re-delivered lines are recognised by their (file, line) key.

Exactly-once results come from two pieces: Spark's checkpointed state store
(deduplication and aggregation state), and the change-log sink, whose
per-batch partitions are overwritten, never appended, when a batch replays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import month_of
from ..operators import claims as C
from ..operators.common import TOTAL
from ..operators.unfilled import counted_by_reason, is_network_rejection
from ..params import HISTORY_FLOOR
from ..sources.tables import RAW_CLAIMS
from .changelog import ChangeLog, source_path

LOAD_COLUMNS = ["feed_file", "feed_row", "claim_date", "month", "paid", "wac_price", "rep", "drug", "inventory_type"]


def claim_lines(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed extract lines as a stream (declared schema, oldest files first)."""
    reader = spark.readStream.schema(RAW_CLAIMS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path(source))


def _prepared_stream(lines: DataFrame, floor=HISTORY_FLOOR) -> DataFrame:
    """Stream of typed claim lines, without the batch-only deduplication."""
    conformed = C.conform_schema(lines)
    return (conformed.select(*C._line_columns(conformed))
            .filter(F.col("claim_date") >= C.ts_lit(floor))
            .withColumn("month", F.date_format("claim_date", "yyyy-MM")))


def _run(query, checkpoint: str, sink, trigger_once: bool = True):
    writer = query.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    handle = writer.start()
    if trigger_once:
        handle.awaitTermination()
    return handle


def incremental_load(spark: SparkSession, source: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Append newly landed extract lines to the prepared claims table.

    Lines are deduplicated on (file, line) in the checkpointed state store,
    which costs one keyed lookup per incoming line instead of a re-read of
    the loaded table, so a re-delivered file adds nothing. The table is stored
    by month, as reports expect it; inside a month each batch has its own
    partition, which a replay overwrites. Runs until the landed files are consumed.
    """
    log = ChangeLog(table, C.LINE_KEY, by=("month",))
    lines = (_prepared_stream(claim_lines(spark, source, max_files_per_trigger))
             .dropDuplicates(C.LINE_KEY).select(*C.PREPARED_COLUMNS))
    _run(lines.writeStream.outputMode("append"), checkpoint, lambda df, bid: log.write(df, bid))


def loaded_claims(spark: SparkSession, table: str) -> DataFrame:
    """The prepared claims table written by :func:`incremental_load`."""
    schema = C.prepare_claims(spark.createDataFrame([], RAW_CLAIMS)).schema
    return ChangeLog(table, C.LINE_KEY).read_all(spark, schema).select(*C.PREPARED_COLUMNS)


def monthly_cash_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Program cash and line count per month, updated as lines arrive.

    Deduplication and the per-month sums live in the checkpointed state
    store; each batch emits only the months it changed.
    """
    lines = _prepared_stream(claim_lines(spark, source, max_files_per_trigger)).dropDuplicates(C.LINE_KEY)
    agg = (lines.filter(F.col("inventory_type") == "340B").groupBy("month")
           .agg(F.sum("paid").cast(TOTAL).alias("cash"), F.count(F.lit(1)).alias("lines")))
    log = ChangeLog(table, ["month"])
    _run(agg.writeStream.outputMode("update"), checkpoint, lambda df, bid: log.write(df, bid))
    return log.current(spark, agg.schema).select("month", "cash", "lines").orderBy("month")


def network_rejections_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Per claim day: unpaid lines rejected for the pharmacy-number reason, counted once each."""
    lines = _prepared_stream(claim_lines(spark, source, max_files_per_trigger)).dropDuplicates(C.LINE_KEY)
    hits = lines.filter((F.col("paid") == 0) & is_network_rejection(F.col("primary_claim_message")))
    agg = hits.groupBy(F.to_date("claim_date").alias("day")).agg(
        F.count(F.lit(1)).alias("scripts"), F.sum("wac_price").cast(TOTAL).alias("wac"))
    log = ChangeLog(table, ["day"])
    _run(agg.writeStream.outputMode("update"), checkpoint, lambda df, bid: log.write(df, bid))
    return log.current(spark, agg.schema).select("day", "scripts", "wac").orderBy("day")


def unfilled_backlog_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per claim day: claims whose latest version is unpaid, and their WAC price.

    Per-claim state (the latest version by extract time, then file, then
    line) is kept in the state store, so a later version replaces an earlier
    one whatever the arrival order. Changed claims go to the change log;
    the backlog is an aggregate over current claims.
    """
    lines = _prepared_stream(claim_lines(spark, source, max_files_per_trigger)).filter(
        F.col("rx_number").isNotNull())
    order = F.struct("extracted_at", "feed_file", "feed_row")
    claims = lines.groupBy("rx_number", F.to_date("claim_date").alias("claim_day")).agg(
        F.max_by(F.struct("paid", "wac_price"), order).alias("cur"))
    flat = claims.select("rx_number", "claim_day", "cur.paid", "cur.wac_price")
    log = ChangeLog(table, ["rx_number", "claim_day"])
    _run(flat.writeStream.outputMode("update"), checkpoint, lambda df, bid: log.write(df, bid))
    current = log.current(spark, flat.schema)
    return (current.filter(F.col("paid") == 0).groupBy("claim_day")
            .agg(F.count(F.lit(1)).alias("open_claims"), F.coalesce(F.sum("wac_price"), F.lit(0)).cast(TOTAL)
                 .alias("open_wac"))
            .orderBy("claim_day"))


def unfilled_by_reason_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Unfilled scripts and their WAC value per workflow priority and month, each script once.

    The state store keeps the latest line of every claim, and each batch logs the claims it
    changed. Of open claims for the same patient, drug and month only the one of the greatest
    value counts. As all of them stay in the log, the next one takes its place when it is paid.
    Only open claims carry their patient, drug, priority and value.
    """
    lines = _prepared_stream(claim_lines(spark, source, max_files_per_trigger)).filter(F.col("rx_number").isNotNull())
    script = F.when(F.col("paid") == 0, F.struct("patient_full_name", "drug", "rx_priority", "wac_value")).alias("script")
    # The greatest struct is the latest line, as its first three fields are the order of versions.
    latest = lines.groupBy("rx_number", F.to_date("claim_date").alias("claim_day")).agg(
        F.max(F.struct("extracted_at", "feed_file", "feed_row", "paid", script)).alias("cur"))
    claims = latest.select("rx_number", "claim_day", "cur.paid", F.when(
        F.col("cur.paid") == 0, F.struct("cur.feed_file", "cur.feed_row", "cur.script.*")).alias("script"))
    log = ChangeLog(table, ["rx_number", "claim_day"])
    _run(claims.writeStream.outputMode("update"), checkpoint, lambda df, bid: log.write(df, bid))
    return counted_by_reason(log.current(spark, claims.schema).select("paid", month_of("claim_day").alias("month"), "script.*"))


def run_folder(root: str, name: str) -> tuple[str, str]:
    """Table and checkpoint folders of one streaming job under ``root``."""
    return os.path.join(root, name, "table"), os.path.join(root, name, "checkpoint")
