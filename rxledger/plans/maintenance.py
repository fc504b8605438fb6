"""Writing the prepared tables that the reports read in production.

``write_prepared_tables`` turns a folder of landed feeds into prepared
Parquet tables in one output folder: claims partitioned by month with their
quarantine beside them, the ledger with its undated rows beside it, the
remittances, the roster and the masked tracker (as a headered CSV, the form
it is shared in). Counts are read back from the written files.

``write_console_report`` writes the console financial summary as
fixed-width text lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import claims as C
from ..operators import infusions as I
from ..operators import unfilled as U
from ..sources import sinks
from ..sources.tables import read_table
from .infusions import prepared_ledger
from .providers import prepared_roster
from .remittances import masked_tracker, prepared_remittances


def write_prepared_tables(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write every prepared table under ``out``; one row per table with its written row count."""
    raw_claims = read_table(spark, base, "rx_claims")
    paths = {
        "claims": os.path.join(out, "claims"),
        "claims_quarantine": os.path.join(out, "claims_quarantine"),
        "ledger": os.path.join(out, "ledger"),
        "ledger_undated": os.path.join(out, "ledger_undated"),
        "remittances": os.path.join(out, "remittances"),
        "roster": os.path.join(out, "roster"),
    }
    C.write_prepared_claims(C.prepare_claims(raw_claims), paths["claims"], mode="errorifexists")
    C.quarantine_claims(raw_claims).write.mode("errorifexists").parquet(paths["claims_quarantine"])
    ledger = prepared_ledger(spark, base)
    ledger.select(*I.LEDGER_COLUMNS).write.mode("errorifexists").parquet(paths["ledger"])
    I.undated_rows(ledger).write.mode("errorifexists").parquet(paths["ledger_undated"])
    prepared_remittances(spark, base).write.mode("errorifexists").parquet(paths["remittances"])
    prepared_roster(spark, base).write.mode("errorifexists").parquet(paths["roster"])
    counts = sinks.written_counts(spark, paths)
    tracker_path = os.path.join(out, "tracker_masked_csv")
    sinks.write_report_csv(masked_tracker(spark, base), tracker_path)
    tracker_rows = spark.read.option("header", True).option("multiLine", True).option("escape", '"') \
        .csv(tracker_path).count()
    return counts.unionByName(spark.createDataFrame([("tracker_masked_csv", tracker_rows)], counts.schema))


def fixed_width(df: DataFrame, widths: dict[str, int], keep: tuple[str, ...] = ()) -> DataFrame:
    """One text line per row: each column right-aligned in its width (money with two decimals).

    Columns in ``keep`` are carried along (for ordering the lines).
    """
    parts = []
    for col, width in widths.items():
        value = F.col(col)
        if dict(df.dtypes)[col].startswith("decimal"):
            value = F.format_number(F.col(col).cast("double"), 2)
        parts.append(F.lpad(F.coalesce(value.cast("string"), F.lit("")), width, " "))
    return df.select(F.concat_ws(" ", *parts).alias("value"), *keep)


def write_console_report(spark: SparkSession, base: str, path: str) -> int:
    """The console monthly summary as fixed-width text, with its figures as a table and the rejected lines beside it."""
    lines = C.strict_claim_lines(read_table(spark, base, "rx_claims"))
    U.console_monthly_summary(lines).write.mode("errorifexists").parquet(os.path.join(path, "figures"))
    summary = spark.read.parquet(os.path.join(path, "figures"))
    widths = {"month": 8, "paid_total": 18, "program_cost": 18, "spread": 18, "unfilled_wac": 18}
    header = spark.createDataFrame([(" ".join(n.rjust(w) for n, w in widths.items()), 0, "")],
                                   "value string, _o int, _m string")
    body = fixed_width(summary.withColumn("_o", F.when(F.col("month") == "TOTAL", 2).otherwise(1))
                       .withColumn("_m", F.col("month")), widths, keep=("_o", "_m"))
    # The report is one line per month: a single sorted partition writes it in order.
    (header.unionByName(body).coalesce(1).sortWithinPartitions("_o", "_m").select("value")
     .write.mode("errorifexists").text(os.path.join(path, "summary")))
    lines.filter(F.col("claim_date").isNull()).select("feed_file", "feed_row", "created_on").write.mode(
        "errorifexists").parquet(os.path.join(path, "rejected_lines"))
    return spark.read.text(os.path.join(path, "summary")).count()
