"""Choice lists of the report filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def facet_values(tables: list[tuple[DataFrame, dict[str, str]]], omit_empty: tuple[str, ...] = ()) -> DataFrame:
    """Distinct non-null values per facet, with the facet's number of distinct values.

    ``tables`` pairs each table with its facets (facet name to column). Values compare exactly;
    facets in ``omit_empty`` also drop the empty string. A table is read once for
    all its facets, which are its grouping sets; counts come from a per-facet aggregate
    over the distinct values, joined back (a handful of rows, which
    adaptive execution broadcasts once their size is measured).
    """
    parts = []
    for df, facets in tables:
        texts = df.select(*[F.col(column).cast("string").alias(facet) for facet, column in facets.items()])
        groups = texts.groupingSets([[F.col(facet)] for facet in facets], *map(F.col, facets)).agg(F.count(F.lit(1)).alias("rows"))
        # A group has a value in the column of its own facet only.
        kept = [F.when(F.col(f).isNotNull() & ((F.col(f) != "") | F.lit(f not in omit_empty)), F.struct(F.lit(f).alias("facet"), F.col(f).alias("value")))
                for f in facets]
        parts.append(groups.select(F.coalesce(*kept).alias("choice")).where("choice is not null").select("choice.*"))
    values = reduce(DataFrame.unionByName, parts)
    counts = values.groupBy("facet").agg(F.count(F.lit(1)).alias("n_values"))
    return values.join(counts, "facet").orderBy("facet", "value")


def filter_facets(df: DataFrame, **equals: str | None) -> DataFrame:
    """ANDed equality filters on named columns; ``All`` (or None) means no filter on that column."""
    out = df
    for col, value in equals.items():
        if value is not None and value != "All":
            out = out.filter(F.col(col) == F.lit(value))
    return out
