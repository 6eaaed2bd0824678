"""Histograms and seeded samples.

Histograms bin the whole series: the bounds come from a one-row aggregate
broadcast back to every task, and the counts from a grouped aggregate, so
only one row per bin ever reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def equal_width_histograms(series: DataFrame) -> DataFrame:
    """Equal-width histograms of several series in one pass.

    ``series`` has columns ``series`` (name), ``bins`` (bin count of that
    series) and ``v`` (a value).  Each series is split into ``bins`` equal
    widths over [min, max] of its non-NULL values, numbered 1..bins; a value
    equal to the maximum goes in the last bin and a constant series has a
    single bin.  One row per series and non-empty bin with ``lower``,
    ``upper`` and ``count``; a series' counts add up to its non-NULL values.
    The per-series bounds are one small grouped aggregate (a row per series)
    broadcast back, and the counts a grouped aggregate, so every value is
    read twice and only one row per bin reaches a single task.
    """
    v = series.select("series", F.col("bins").cast("int").alias("bins"),
                      F.col("v").cast(T.DoubleType()).alias("v")).where(F.col("v").isNotNull())
    bounds = v.groupBy("series").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    position = F.floor((F.col("v") - F.col("lo")) * F.col("bins") / (F.col("hi") - F.col("lo"))) + 1
    binned = v.join(F.broadcast(bounds), "series").select(
        "series", "bins", "lo", "hi",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(position, F.col("bins")))
        .cast("int").alias("bin"))
    counts = binned.groupBy("series", "bin", "bins", "lo", "hi").agg(F.count(F.lit(1)).alias("count"))
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    return counts.select(
        "series", "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
        "count")


def equal_width_histogram(values: DataFrame, column: str, bins: int, series: str | None = None) -> DataFrame:
    """Equal-width histogram of one column; see :func:`equal_width_histograms`.

    Returns ``bin, lower, upper, count``, preceded by ``series`` if named.
    """
    frame = values.select(F.lit(series or "").alias("series"), F.lit(bins).alias("bins"),
                          F.col(column).alias("v"))
    out = equal_width_histograms(frame)
    return out if series is not None else out.drop("series")


def key_sample_flag(key: Column | str, fraction: float, seed: int) -> Column:
    """True for keys kept by a seeded sample of rate ``fraction``.

    Each key is kept or not by a hash of the key and the seed, so every row of
    a kept key is kept, a key's fate does not depend on partitioning, and the
    same seed keeps the same keys on every run.
    """
    key = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(key, F.lit(seed))
    # Map the 64-bit hash to [0, 1) using its low 53 bits.
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return u < fraction


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose ``key`` is kept by :func:`key_sample_flag`."""
    return df.where(key_sample_flag(key, fraction, seed))
