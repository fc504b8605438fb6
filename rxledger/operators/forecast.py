"""Cash forecasts for planning: a linear trend per monthly series.

The history is first reduced to one row per series and month; the fit uses
Spark's regression aggregates over all months of each series, so
no series is ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_index(month: Column) -> Column:
    """``yyyy-MM`` text as a running month number (year * 12 + month - 1)."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def index_month(idx: Column) -> Column:
    return F.date_format(F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")


def trend_forecast(monthly: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast ``horizon`` months after each series' last month.

    ``monthly`` has ``series``, ``month`` (``yyyy-MM``) and ``cash``. The
    forecast is the least-squares line through all its months; a series with
    a single month repeats its mean. Months without rows count as absent,
    not as zero.
    """
    history = monthly.withColumn("t", month_index(F.col("month")))
    y = F.col("cash").cast("double")
    fit = history.groupBy("series").agg(
        F.regr_slope(y, F.col("t").cast("double")).alias("slope"),
        F.regr_intercept(y, F.col("t").cast("double")).alias("intercept"),
        F.avg(y).alias("mean"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("history_months"),
        F.max_by(y, F.col("t")).alias("last_actual"))
    ahead = fit.select("*", F.explode(F.sequence(F.col("last_t") + 1, F.col("last_t") + horizon)).alias("t"))
    line = F.col("intercept") + F.col("slope") * F.col("t").cast("double")
    return (ahead.select(
        "series", index_month(F.col("t")).alias("month"),
        F.coalesce(line, F.col("mean")).alias("forecast"),
        F.when(F.col("slope").isNotNull(), F.lit("linear_trend")).otherwise(F.lit("mean")).alias("method"),
        "history_months", "last_actual")
        .orderBy("series", "month"))
