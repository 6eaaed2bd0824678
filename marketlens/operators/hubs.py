"""Places for delivery hubs: as few kilometres as possible from the nearest hub to the customers.

Orders are first summed per place.  Zips have five digits, so there are at most 100,000 places, however many
orders there are, and their table (a few megabytes) is sent to every task.  The search then adds the best hub until
there are enough, and exchanges one hub for a better place as long as that helps.  In each step every place is a
candidate, weighed against all others by the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.geo import EARTH_RADIUS, haversine
from marketlens.session import checkpointed

#: Places closer than this many decimals of a degree (about 0.1 m) are one.
DECIMALS = 6
#: The search ends when no exchange saves more than this share of all kilometres.
LEAST_GAIN = 1e-4
#: Distances that a task holds at a time.
AT_ONCE = 2_000_000


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Kilometres between unit vectors, one row for each of ``points``."""
    squares = sum((points[:, None, k] - others[None, :, k]) ** 2 for k in range(3))
    return 2 * EARTH_RADIUS["km"] * np.arcsin(np.minimum(np.sqrt(squares) / 2, 1))


def choose_places(places: DataFrame, most: int) -> list[tuple[str, float, float]]:
    """The ``most`` places (all, if there are fewer) that serve the orders best: zip, latitude and longitude.

    ``places`` has ``zip``, ``lat``, ``lng`` and ``n_orders``, one row per place.
    """
    spark = places.sparkSession
    table = places.toPandas().sort_values("zip", ignore_index=True)
    lat, lng = np.radians(table.lat.to_numpy(float)), np.radians(table.lng.to_numpy(float))
    points = np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], 1)
    orders = table.n_orders.to_numpy(float)
    shared = spark.sparkContext.broadcast((points, orders))
    candidates = spark.range(len(table), numPartitions=max(1, min(len(table) // 100, spark.sparkContext.defaultParallelism)))

    def best_change(hubs: list[int], exchange: bool) -> tuple[float, int, int]:
        """Kilometres that the best new hub adds (below 0: saves), the hub, and the one that it replaces."""
        near = np.full((2, len(points)), np.pi * EARTH_RADIUS["km"])
        served = np.zeros((len(points), len(hubs) if exchange else 0))
        if hubs:
            apart = _distances(points[hubs], points)
            near[:min(2, len(hubs))] = np.sort(apart, 0)[:2]
            if exchange:
                served[np.arange(len(points)), apart.argmin(0)] = 1
        state = spark.sparkContext.broadcast((near, served))

        def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            (all_points, weights), ((first, second), by_hub) = shared.value, state.value
            for batch in batches:
                ids = batch["id"].to_numpy()
                for part in np.array_split(ids, max(1, len(ids) * len(weights) // AT_ONCE)):
                    to_new = _distances(all_points[part], all_points)
                    added = (np.minimum(to_new, first) - first) * weights
                    change, replaced = added.sum(1), np.full(len(part), -1)
                    if by_hub.shape[1]:
                        without = (np.minimum(to_new, second) - first) * weights
                        changes = change[:, None] + (without - added) @ by_hub
                        replaced = changes.argmin(1)
                        change = changes.min(1)
                    yield pd.DataFrame({"change": change.round(3), "place": part, "replaced": replaced})

        best = (candidates.mapInPandas(weigh, "change double, place long, replaced long")
                .agg(F.min(F.struct("change", "place", "replaced")).alias("best")).head().best)
        state.unpersist()
        return best

    chosen: list[int] = []
    while len(chosen) < min(most, len(table)):
        chosen.append(best_change(chosen, False)[1])
    while 0 < len(chosen) < len(table):
        total = (_distances(points[chosen], points).min(0) * orders).sum()
        change, place, replaced = best_change(chosen, True)
        if change >= -LEAST_GAIN * total:
            break
        chosen[replaced] = place
    return [(row.zip, row.lat, row.lng) for row in table.loc[chosen].itertuples()]


def delivery_hubs(demand: DataFrame, most: int = 10) -> DataFrame:
    """Each zip of ``demand`` with the nearest of ``most`` hubs and the distance to it.

    ``demand`` has one row per ``zip_code_prefix`` with ``n_orders`` and its mean location; zips without
    one are left out.  Hubs are zips of ``demand``.  Of equally near hubs the smallest text serves a zip.
    """
    lat, lng = "geo_lat_mean", "geo_lng_mean"
    demand = checkpointed(demand.select("zip_code_prefix", "n_orders", lat, lng)
                          .where(F.col("zip_code_prefix").isNotNull() & F.col(lat).isNotNull() & F.col(lng).isNotNull()))
    places = (demand.groupBy(F.round(lat, DECIMALS), F.round(lng, DECIMALS))
              .agg(F.min(F.struct(F.col("zip_code_prefix").alias("zip"), F.col(lat).alias("lat"), F.col(lng).alias("lng"))).alias("p"),
                   F.sum("n_orders").alias("n_orders"))
              .select("p.*", "n_orders"))
    hubs = choose_places(places, most)
    if not hubs:
        return demand.select("zip_code_prefix", "n_orders", F.lit(None).cast("string").alias("hub_zip"),
                             F.lit(None).cast("double").alias("distance_km"))
    nearest = F.array_min(F.array(*[F.struct(haversine(lat, lng, F.lit(y), F.lit(x)).alias("km"), F.lit(name).alias("zip"))
                                    for name, y, x in hubs]))
    return (demand.withColumn("_hub", nearest)
            .select("zip_code_prefix", "n_orders", F.col("_hub.zip").alias("hub_zip"), F.col("_hub.km").alias("distance_km")))
