"""Location operators: zip centroids, attaching them to order lines, distances.

The geo table has many points per zip prefix, far more for popular zips.  It
is always reduced to one row per zip (or per zip and state) before any join,
with aggregates that combine map-side, so a hot zip never lands whole in one
task.  The reduced table has at most one row per distinct zip prefix, and the
join that attaches it is left to Spark: it broadcasts the table while its
measured size stays under the broadcast threshold and falls back to a
shuffle join beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.geo import haversine

ZIP = "geolocation_zip_code_prefix"


def zip_centroids(geo: DataFrame) -> DataFrame:
    """One row per zip prefix text: mean coordinates, most frequent city and state.

    Repeated points count each time.  City and state are chosen
    independently; ties take the smallest text.  A NULL zip is a group.
    """
    return geo.groupBy(ZIP).agg(
        F.avg("geolocation_lat").alias("geo_lat_mean"),
        F.avg("geolocation_lng").alias("geo_lng_mean"),
        F.mode("geolocation_city", deterministic=True).alias("geolocation_city"),
        F.mode("geolocation_state", deterministic=True).alias("geolocation_state"),
    )


def zip_state_lists(geo: DataFrame) -> DataFrame:
    """One row per zip: mean coordinates, most frequent city, ``geo_states`` (distinct states of its points) and their number.

    Points without a zip are left out.  A point without a state gives a NULL in the list, so no list is empty.
    """
    per_zip = (geo.where(F.col(ZIP).isNotNull())
               .groupBy(ZIP)
               .agg(F.avg("geolocation_lat").alias("geo_lat_mean"),
                    F.avg("geolocation_lng").alias("geo_lng_mean"),
                    F.mode("geolocation_city", deterministic=True).alias("geolocation_city"),
                    F.collect_set(F.struct("geolocation_state")).alias("_states")))
    return per_zip.select(ZIP, "geolocation_city", "geo_lat_mean", "geo_lng_mean",
                          F.col("_states.geolocation_state").alias("geo_states"), F.array_size("_states").alias("n_states"))


def zip_state_centroids(geo: DataFrame) -> DataFrame:
    """One row per distinct (zip, state) among points with a zip.

    Coordinates and city are those of the whole zip, whatever the state, so a
    zip seen with two states has two rows with equal figures.
    """
    return zip_state_lists(geo).select(ZIP, F.explode("geo_states").alias("geolocation_state"),
                                       "geolocation_city", "geo_lat_mean", "geo_lng_mean")


def attach_locations(lines: DataFrame, centroids: DataFrame,
                     roles: Sequence[tuple[str, str]] = (("customer_", "customer_zip_code_prefix"),
                                                         ("seller_", "seller_zip_code_prefix")),
                     keep: Sequence[str] = ("geo_lat_mean", "geo_lng_mean"),
                     keep_extra: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Left join ``centroids`` once per role, on the exact zip text.

    For each ``(prefix, zip_column)`` the centroid columns in ``keep`` (plus
    ``keep_extra[prefix]``) are attached as ``prefix + column``.  An unknown
    zip gives NULLs; a zip with several centroid rows gives several rows.
    Each copy of the centroids is renamed before its join, so no column
    reference is ambiguous.
    """
    keep_extra = keep_extra or {}
    out = lines
    for prefix, zip_col in roles:
        cols = list(keep) + list(keep_extra.get(prefix, ()))
        side = centroids.select(F.col(ZIP).alias(zip_col), *[F.col(c).alias(prefix + c) for c in cols])
        out = out.join(side, on=zip_col, how="left")
    return out


def shipping_distance(lines: DataFrame, centroids: DataFrame) -> DataFrame:
    """Seller-to-customer great-circle distance of every order line, km and miles.

    ``lines`` are order lines with customer and seller zips; ``centroids``
    one row per zip (see :func:`zip_centroids`).  NULL where either zip has
    no centroid.  Native trigonometric expressions, no Python per row.
    """
    located = attach_locations(lines, centroids)
    args = ("seller_geo_lat_mean", "seller_geo_lng_mean", "customer_geo_lat_mean", "customer_geo_lng_mean")
    return located.select("order_id", "order_item_id", "seller_id", "customer_id",
                          haversine(*args, unit="km").alias("distance_km"),
                          haversine(*args, unit="mi").alias("distance_mi"))


def zip_number(c: Column | str) -> Column:
    """The number that a zip prefix writes: one to five digits, white space around them ignored; NULL for other texts."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(c, r"(?U)^\s*([0-9]{1,5})\s*$", 1).try_cast("int")


def nearest_zip_locations(zips: DataFrame, geo: DataFrame) -> DataFrame:
    """Each distinct ``zip_code_prefix`` of ``zips`` with the mean location of the nearest number that has points.

    '1037' and '01037' are one number.  A number with points of its own keeps their mean; of two
    equally near numbers the smaller one lends its location.  Texts that are no number get NULLs.

    Points and zips are first reduced to one row per number.  There are at most 100,000 numbers of
    five digits, so the two running lookups, which order them in one task, stay that small for any input.
    """
    zips = zips.select("zip_code_prefix").where(F.col("zip_code_prefix").isNotNull()).distinct()
    zips = zips.withColumn("_number", zip_number("zip_code_prefix"))
    located = (geo.groupBy(zip_number(ZIP).alias("_number"))
               .agg(F.struct(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")).alias("_place"))
               .where(F.col("_number").isNotNull()))
    numbers = zips.select("_number").where(F.col("_number").isNotNull()).distinct().join(located, "_number", "full")
    own = F.when(F.col("_place").isNotNull(), F.struct("_number", "_place"))
    upwards = Window.orderBy("_number").rowsBetween(Window.unboundedPreceding, 0)
    downwards = Window.orderBy("_number").rowsBetween(0, Window.unboundedFollowing)
    numbers = numbers.select("_number", F.last(own, ignorenulls=True).over(upwards).alias("_below"),
                             F.first(own, ignorenulls=True).over(downwards).alias("_above"))
    below_is_nearer = F.col("_number") - F.col("_below._number") <= F.col("_above._number") - F.col("_number")
    source = F.when(F.col("_above").isNull() | below_is_nearer, F.col("_below")).otherwise(F.col("_above"))
    return (zips.join(numbers.select("_number", source.alias("_source")), "_number", "left")
            .select("zip_code_prefix", F.col("_source._place.lat").alias("geo_lat_mean"),
                    F.col("_source._place.lng").alias("geo_lng_mean"),
                    F.lpad(F.col("_source._number").cast("string"), 5, "0").alias("source_zip")))
