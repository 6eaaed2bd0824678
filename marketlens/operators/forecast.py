"""Forecasts: delivery times at purchase and review scores at arrival, by linear regression on the past, and weekly demand.

A regression needs only sums of products of its features.  They are taken over whole numbers
and added up as exact decimals in one grouped aggregate, so the model doesn't depend on how the
rows are partitioned, and one row of sums is all that leaves the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import calendar_days, weekend_label

#: Share of a feature's variance that is added to it before solving; keeps unrelated features near zero.
RIDGE = 1e-4

#: Features known at purchase, in whole units, by the column that they come from.
ORDER_FEATURES = ("distance_100m", "promised_days", "freight_cents", "weight_g", "n_lines", "weekend")


def purchase_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order of ``orders``, ORDER_FEATURES; those of the lines are NULL for an order without usable lines.

    ``lines`` has ``order_id``, ``distance_km``, ``freight_value`` and ``product_weight_g``.
    """
    per_order = lines.groupBy("order_id").agg(
        F.round(F.avg("distance_km") * 10).cast("long").alias("distance_100m"),
        (F.sum("freight_value") * 100).cast("long").alias("freight_cents"),
        F.sum("product_weight_g").cast("long").alias("weight_g"),
        F.count(F.lit(1)).alias("n_lines"))
    return (orders.withColumns({
        "promised_days": calendar_days("order_purchase_timestamp", "order_estimated_delivery_date").cast("long"),
        "weekend": (weekend_label("order_purchase_timestamp") == "weekend").cast("long")})
        .join(per_order, "order_id", "left"))


def fit_linear(rows: DataFrame, features: Sequence[str], target: str) -> Mapping[str, float] | None:
    """Weights by feature and the constant (key ``""``) of a least-squares fit; None if no row has a target.

    Features and target are whole numbers.  A NULL feature counts as the feature's mean, so it
    neither raises nor lowers a prediction.  A feature that never varies gets weight 0.
    """
    rows = rows.where(F.col(target).isNotNull())
    names = [*features, target]
    sums = {"n": F.count(F.lit(1))}
    for name in names:
        sums[f"n {name}"] = F.count(name)
        sums[f"s {name}"] = F.sum(F.col(name).cast("decimal(18,0)"))
    for a, b in combinations_with_replacement(names, 2):
        both = F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")
        sums[f"p {a} {b}"] = F.sum(both)
        sums[f"a {a} {b}"] = F.sum(F.when(F.col(b).isNotNull(), F.col(a).cast("decimal(18,0)")))
        sums[f"b {a} {b}"] = F.sum(F.when(F.col(a).isNotNull(), F.col(b).cast("decimal(18,0)")))
        sums[f"c {a} {b}"] = F.count(both)
    found = rows.agg(*[c.alias(k) for k, c in sums.items()]).head().asDict()
    if not found["n"]:
        return None
    value = {k: float(v or 0) for k, v in found.items()}
    mean = {a: value[f"s {a}"] / max(value[f"n {a}"], 1) for a in names}
    # Sums of products around the means, over the rows that have both; others add nothing.
    around = np.zeros((len(names), len(names)))
    for (i, a), (j, b) in combinations_with_replacement(list(enumerate(names)), 2):
        key = f"{a} {b}"
        around[i, j] = around[j, i] = (value[f"p {key}"] - mean[a] * value[f"b {key}"] - mean[b] * value[f"a {key}"]
                                       + mean[a] * mean[b] * value[f"c {key}"])
    scale = np.sqrt(np.diag(around))[:-1]
    used = np.flatnonzero(scale > 1e-6 * (1 + np.abs([mean[f] for f in features])))
    weights = np.zeros(len(features))
    if len(used):
        alike = around[np.ix_(used, used)] / np.outer(scale[used], scale[used])
        weights[used] = np.linalg.solve(alike + RIDGE * np.eye(len(used)), around[used, -1] / scale[used]) / scale[used]
    constant = mean[target] - sum(w * mean[f] for w, f in zip(weights, features))
    return {"": float(constant), **{f: float(w) for f, w in zip(features, weights)},
            **{f"mean {f}": mean[f] for f in features}}


def linear_prediction(model: Mapping[str, float] | None, features: Sequence[str]) -> Column:
    """The model's prediction as a native expression; NULL without a model."""
    if model is None:
        return F.lit(None).cast("double")
    out = F.lit(model[""])
    for f in features:
        out = out + F.lit(model[f]) * F.coalesce(F.col(f).cast("double"), F.lit(model[f"mean {f}"]))
    return out


def forecast_delivery_days(orders: DataFrame, lines: DataFrame, cutoff: str) -> DataFrame:
    """Days to deliver of each order purchased at or after ``cutoff``, predicted from what is known at purchase.

    The model learns from orders purchased and delivered before ``cutoff``.  ``actual_days`` is
    NULL for orders not delivered (yet).  Predictions are never below 0.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")
    rows = purchase_features(orders, lines).withColumn("actual_days", F.when(
        F.col("order_status") == "delivered", calendar_days("order_purchase_timestamp", "order_delivered_customer_date")))
    past = rows.where((F.col("order_purchase_timestamp") < at) & (F.col("order_delivered_customer_date") < at))
    model = fit_linear(past, ORDER_FEATURES, "actual_days")
    return (rows.where(F.col("order_purchase_timestamp") >= at)
            .select("order_id", "actual_days",
                    F.greatest(linear_prediction(model, ORDER_FEATURES), F.lit(0.0) if model else F.lit(None).cast("double"))
                    .alias("predicted_days")))


#: Features known when an order arrives, in whole units.
ARRIVAL_FEATURES = ("late", "days_late", "days", "n_lines", "n_sellers", "price_cents", "freight_cents", "weight_g",
                    "installments", "same_state")
#: Days beyond this count as this many, so that single deliveries lost for months don't bend the line.
MOST_DAYS = 60


def arrival_features(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order of ``orders``, ARRIVAL_FEATURES; those of lines and payments are NULL for an order without any.

    ``lines`` has ``order_id``, ``seller_id``, ``price``, ``freight_value``, ``product_weight_g``, and ``same_state``:
    whether seller and customer live in one state.
    """
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("seller_id").alias("n_sellers"),
        (F.sum("price") * 100).cast("long").alias("price_cents"), (F.sum("freight_value") * 100).cast("long").alias("freight_cents"),
        F.sum("product_weight_g").cast("long").alias("weight_g"), F.min(F.col("same_state").cast("long")).alias("same_state"))
    paid = payments.groupBy("order_id").agg(F.max("payment_installments").cast("long").alias("installments"))

    def days(start: str) -> Column:
        passed = calendar_days(start, "order_delivered_customer_date")
        return F.greatest(F.lit(0), F.least(F.lit(MOST_DAYS), passed)).cast("long")

    return (orders.withColumns({
        "late": (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("long"),
        "days_late": days("order_estimated_delivery_date"), "days": days("order_purchase_timestamp")})
        .join(per_order, "order_id", "left").join(paid, "order_id", "left"))


def forecast_review_scores(orders: DataFrame, lines: DataFrame, payments: DataFrame, reviews: DataFrame, cutoff: str) -> DataFrame:
    """The score each order delivered at or after ``cutoff`` will get, predicted from what is known at its arrival.

    ``reviews`` are clean reviews; an order's score is their mean.  The model learns from orders delivered, and
    reviews created, before ``cutoff``.  ``actual_score`` is NULL without a review, ``predicted_score`` only
    if there is nothing to learn from.  Predictions lie between 1 and 5.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")
    scores = reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("actual_score"),
        F.round(1000 * F.avg(F.when(F.col("review_creation_date") < at, F.col("review_score")))).cast("long").alias("known_score"))
    rows = (arrival_features(orders.where(F.col("order_status") == "delivered"), lines, payments)
            .join(scores, "order_id", "left"))
    model = fit_linear(rows.where(F.col("order_delivered_customer_date") < at), ARRIVAL_FEATURES, "known_score")
    predicted = linear_prediction(model, ARRIVAL_FEATURES) / 1000
    return (rows.where(F.col("order_delivered_customer_date") >= at)
            .select("order_id", "actual_score",
                    (F.greatest(F.lit(1.0), F.least(F.lit(5.0), predicted)) if model else predicted).alias("predicted_score")))


#: Weeks ahead, weeks that a trend is fitted to, and how much better than the recent mean a trend must have been.
AHEAD, FITTED, BETTER = 8, 52, 0.8


def forecast_demand(sales: DataFrame, cutoff: str) -> DataFrame:
    """Units of each category in each of the eight weeks from ``cutoff`` (a Monday) on, learned from earlier weeks.

    ``sales`` has a row per unit with ``product_category_name`` (NULL is a category) and ``sold_at``.
    Two forecasts compete per category: its mean over the last eight weeks, and the line through its
    last year.  Both are tried on the last eight known weeks first, and the line is taken where it was clearly
    better.  Weeks without sales since a category's first one count as 0.  Each category is reduced to
    its weekly counts before anything else, so no task sees a category's single sales.
    """
    week = F.floor(F.datediff(F.to_date("sold_at"), F.to_date(F.lit(cutoff))) / 7).cast("int")
    weekly = (sales.groupBy("product_category_name", week.alias("week")).agg(F.count(F.lit(1)).alias("units"))
              .groupBy("product_category_name").agg(F.min("week").alias("first"), F.map_from_entries(
                  F.collect_list(F.struct("week", "units"))).alias("units")))
    known = F.greatest(F.col("first"), F.lit(-FITTED - AHEAD))
    series = (weekly.where(F.col("first") < 0)
              .select("product_category_name", "units", F.explode(F.sequence(known, F.lit(AHEAD - 1))).alias("week"))
              .select("product_category_name", "week", F.coalesce(F.try_element_at("units", F.col("week")), F.lit(0)).alias("units")))

    def within(first: int, last: int) -> Column:
        return F.when(F.col("week").between(first, last), F.col("units"))

    def line(last: int) -> list[Column]:
        units = within(last - FITTED + 1, last)
        return [F.regr_slope(units, F.col("week")), F.regr_intercept(units, F.col("week"))]

    names = ("slope", "constant", "old_slope", "old_constant", "mean", "old_mean")
    found = series.groupBy("product_category_name").agg(
        *[c.alias(n) for n, c in zip(names, [*line(-1), *line(-1 - AHEAD), F.avg(within(-AHEAD, -1)), F.avg(within(-2 * AHEAD, -1 - AHEAD))])],
        F.collect_list(F.when(F.col("week") >= -AHEAD, F.struct("week", "units"))).alias("recent"))

    def error(predicted) -> Column:
        tried = F.filter("recent", lambda r: r["week"] < 0)
        return F.aggregate(tried, F.lit(0.0), lambda total, r: total + F.abs(r["units"] - predicted(r["week"])))

    trend = error(lambda w: F.col("old_constant") + F.col("old_slope") * w) < BETTER * error(lambda w: F.col("old_mean"))
    return (found.withColumn("_trend", trend)
            .select("*", F.explode(F.filter("recent", lambda r: r["week"] >= 0)).alias("r"))
            .select("product_category_name", F.date_add(F.to_date(F.lit(cutoff)), F.col("r.week") * 7).alias("week_start"),
                    F.col("r.units").alias("actual_units"),
                    F.when(F.col("_trend"), F.greatest(F.lit(0.0), F.col("constant") + F.col("slope") * F.col("r.week")))
                    .otherwise(F.col("mean")).alias("predicted_units")))
