"""Profiling and data-quality checks.

Each check scans a table once: all per-column figures of a table come from a
single aggregate, unpivoted afterwards, and the per-table results are unioned
into one frame so that one Spark job answers the whole check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.text import fold_accents


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table, repeats and rows with NULLs included."""
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs per column of every table; NaN, empty and blank text are not NULL."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.unpivot([], df.columns, "column_name", "n_null")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", "n_null"))
    return union_all(parts)


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values that occur in two or more rows, per table, with their counts.

    ``tables`` maps a table name to ``(frame, key column)``.  Exact repeated
    rows count too.  The count is a grouped aggregate combined map-side, so a
    hot key costs one partial row per task.
    """
    return union_all([
        df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
        .select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "n_rows")
        for name, (df, key) in tables.items()
    ])


def value_frequencies(columns: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Rows per value of each ``(frame, column)``; NULL is a value of its own."""
    return union_all([
        df.groupBy(c).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), "n_rows")
        for df, c in columns
    ])


def describe_columns(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum per numeric column.

    ``columns`` picks the columns per table (default: every numeric column).
    All figures are doubles except the count; NULLs are ignored and the
    deviation is NULL below two values.  The mean divides the exact sum.
    """
    parts = []
    for name, df in tables.items():
        cols = list(columns[name]) if columns and name in columns else [
            f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
        stats = df.agg(*[F.struct(
            F.lit(c).alias("column_name"),
            F.count(c).alias("n"),
            (F.sum(c).cast("double") / F.count(c)).alias("mean"),
            F.stddev_samp(F.col(c).cast("double")).alias("stddev"),
            F.min(c).cast("double").alias("min"),
            F.max(c).cast("double").alias("max"),
        ).alias(f"_s{i}") for i, c in enumerate(cols)])
        long = stats.select(F.explode(F.array(*[f"_s{i}" for i in range(len(cols))])).alias("s")).select("s.*")
        parts.append(long.select(F.lit(name).alias("table_name"), "*"))
    return union_all(parts)


def distinct_counts(columns: Mapping[str, tuple[DataFrame, str]], mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Distinct texts of a column before and after accent folding, per table.

    NULL counts as one value when present; case and spaces matter.
    """
    parts = []
    for name, (df, c) in columns.items():
        folded = fold_accents(c, dict(mapping) if mapping else None)
        parts.append(df.agg(
            (F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("long"))).alias("n_before"),
            (F.count_distinct(folded) + F.max(folded.isNull().cast("long"))).alias("n_after"),
        ).select(F.lit(name).alias("table_name"), F.coalesce("n_before", F.lit(0)).alias("n_before"),
                 F.coalesce("n_after", F.lit(0)).alias("n_after")))
    return union_all(parts)


def unmatched_zips(located: DataFrame,
                   roles: Sequence[tuple[str, str]] = (("customer_zip_code_prefix", "customer_geo_lat_mean"),
                                                       ("seller_zip_code_prefix", "seller_geo_lat_mean"))) -> DataFrame:
    """Distinct zip texts that found no location in any role, with their number.

    ``located`` has, per role, the zip column and the attached latitude; a
    zip is unmatched where that latitude is NULL.  The number is a one-row
    aggregate joined back, not a window over everything.
    """
    zips = union_all([located.where(F.col(lat).isNull()).select(F.col(z).alias("zip_code_prefix"))
                   for z, lat in roles]).distinct()
    n = zips.agg(F.count(F.lit(1)).alias("n_unmatched"))
    return zips.crossJoin(F.broadcast(n))
