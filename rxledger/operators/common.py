"""Small building blocks shared by the report operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL = "decimal(38,4)"

# Tables at or under this many rows may be broadcast to every task; larger ones
# go through a shuffle join instead.
BROADCAST_MAX_ROWS = 200_000


def dsum(col: Column | str) -> Column:
    """Sum as ``decimal(38,4)``; an empty sum is 0, not null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def zero_total() -> Column:
    return F.lit(0).cast(TOTAL)


def guarded_pct(num: Column, den: Column) -> Column:
    """``100 * num / max(den, 1)`` as a double."""
    return (F.lit(100.0) * num.cast("double") / F.greatest(den, F.lit(1)).cast("double"))


def guarded_ratio(num: Column, den: Column) -> Column:
    """``num / max(den, 1)`` as a double."""
    return num.cast("double") / F.greatest(den, F.lit(1)).cast("double")


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap whatever
    the table's size.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its size is proven small, else unchanged.

    Unhinted, Spark plans a shuffle join and adaptive execution may still
    switch to a broadcast once the real size is measured.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def top_n(df: DataFrame, n: int | None, *order: Column) -> DataFrame:
    """Sort by ``order`` and keep the first ``n`` rows (all when ``n`` is None).

    Spark plans sort-plus-limit as a per-partition top-k followed by one
    small merge, so no full sort of the input happens.
    """
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(max(int(n), 1))
