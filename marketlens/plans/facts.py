"""The wide tables, each built as one lazy plan from a :class:`ShopTables` bundle.

``order_fact``
    The cleaned wide table: clean reviews, imputed products, one centroid per
    zip.  One row per line, review and payment combination.
``analysis_fact``
    The reporting wide table from uncleaned inputs, with a centroid per zip
    and state.  Every seller, product, customer and month report reads it.
``enriched_fact``
    ``analysis_fact`` with each customer's spend level and a weekend flag.
``clean_order_detail``
    Orders with their payments, customers and lines (orders without lines
    kept), minus the orders whose payment total is an outlier.

Join order is chosen for the shuffles: lines look up their sellers and
products first, orders meet customers at order grain (on ``customer_id``),
and then one join on ``order_id`` brings the two together; reviews and
payments join on the same key and reuse that partitioning.  Dimensions are
broadcast when Spark measures them small.  In the reporting table a zip seen
with several states multiplies its rows: the states travel as a list with the
customer, and rows are multiplied locally at the very end, so that none of the
multiplied rows is shuffled.  In the order fact the location joins come last.
The later joins are left joins on independent keys, so their order does not
change the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import weekend_label
from marketlens.operators.cleaning import (
    clean_reviews,
    drop_null_keys,
    fill_sentinel_dates,
    impute_mode,
    pad_customer_zips,
    project_columns,
)
from marketlens.operators.geo import attach_locations, zip_centroids, zip_state_lists
from marketlens.operators.joins import attach_reviews_payments, order_detail, order_lines
from marketlens.operators.quantiles import discrete_percentiles
from marketlens.operators.reports import MONEY_SUM, customer_totals, spend_levels
from marketlens.schemas import PRODUCT_MEASURES
from marketlens.session import checkpointed
from marketlens.sources.tables import ShopTables


def lines_of(tables: ShopTables, products: DataFrame | None = None,
             customers: DataFrame | None = None, sellers: DataFrame | None = None) -> DataFrame:
    """Order lines (see :func:`order_lines`) from the typed tables.

    ``products``, ``customers`` and ``sellers`` replace the typed tables, for
    instance with imputed products or with customers carrying extra labels.
    """
    return order_lines(tables.typed("orders"), customers if customers is not None else tables.typed("customers"),
                       tables.typed("items"), sellers if sellers is not None else tables.typed("sellers"),
                       products if products is not None else tables.typed("products"))


def located_lines(tables: ShopTables, customers: DataFrame | None = None) -> DataFrame:
    """Order lines with, for the customer's and the seller's zip, the mean coordinates and the number of its states.

    ``customer_geo_states`` lists the states of the customer's zip.  An unknown zip gives NULLs.
    Customers and sellers look up their zips before they meet the lines: a popular zip then has
    few rows to match, and neither lines nor what they multiply to are shuffled by zip.
    """
    zips = zip_state_lists(tables.typed("geolocation"))
    keep = ("geo_lat_mean", "geo_lng_mean", "n_states")
    customers = attach_locations(customers if customers is not None else tables.typed("customers"), zips,
                                 [("customer_", "customer_zip_code_prefix")], keep, {"customer_": ["geo_states"]})
    sellers = attach_locations(tables.typed("sellers"), zips, [("seller_", "seller_zip_code_prefix")], keep)
    return lines_of(tables, customers=customers, sellers=sellers)


def order_fact(tables: ShopTables) -> DataFrame:
    """The cleaned wide order table, columns by name and ``weekday`` last.

    Reviews keep well-formed order ids without exact duplicates; product
    measures are filled with each column's mode; each zip has one centroid
    (mean of all its points).  A repeated customer id multiplies rows.
    """
    reviews = clean_reviews(tables.typed("reviews"))
    products = impute_mode(tables.typed("products"), PRODUCT_MEASURES)
    centroids = zip_centroids(tables.typed("geolocation"))
    fact = attach_reviews_payments(lines_of(tables, products), reviews, tables.typed("payments"))
    fact = attach_locations(fact, centroids)
    fact = fact.withColumn("weekday", weekend_label("order_purchase_timestamp"))
    return project_columns(fact, sort_names=True, last=["weekday"])


def analysis_fact(tables: ShopTables, customers: DataFrame | None = None) -> DataFrame:
    """The reporting wide table from uncleaned inputs, columns by name.

    Raw reviews (every row, broken keys included, score read as a number)
    and raw products.  Locations are the per zip-and-state centroids, so a
    zip seen with two states gives two rows; the customer's state from that
    table is kept as ``customer_geolocation_state``.  ``customers`` may
    replace the typed customers, with extra columns carried into every row.
    """
    fact = attach_reviews_payments(located_lines(tables, customers), tables.typed("reviews"), tables.typed("payments"))
    fact = fact.select("*", F.explode_outer("customer_geo_states").alias("customer_geolocation_state"))
    fact = fact.select("*", F.explode(F.sequence(F.lit(1), F.coalesce("seller_n_states", F.lit(1)))).alias("_nth_state"))
    return project_columns(fact.drop("customer_geo_states", "customer_n_states", "seller_n_states", "_nth_state"), sort_names=True)


def reporting_lines(tables: ShopTables) -> DataFrame:
    """Order lines with ``n_rows``, the number of rows that each has in :func:`analysis_fact`.

    That is its reviews x payments x states of the customer's zip x states of the seller's zip,
    each at least one.  ``score_total`` and ``score_rows`` are the sum and number of review scores
    in those rows.  Reports read this table instead of the multiplied rows.
    """
    reviews = tables.typed("reviews").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_reviews"), F.sum("review_score").alias("_scores"), F.count("review_score").alias("_scored"))
    payments = tables.typed("payments").groupBy("order_id").agg(F.count(F.lit(1)).alias("_payments"))

    lines = attach_reviews_payments(located_lines(tables).drop("customer_geo_states"), reviews, payments)
    repeats = ("_payments", "customer_n_states", "seller_n_states")
    per_review = reduce(Column.__mul__, [F.coalesce(F.col(c).cast("long"), F.lit(1).cast("long")) for c in repeats])
    return lines.withColumns({"n_rows": per_review * F.coalesce("_reviews", F.lit(1).cast("long")),
                              "score_total": per_review * F.col("_scores"), "score_rows": per_review * F.col("_scored")
                              }).drop(*repeats, "_reviews", "_scores", "_scored")


def enriched_fact(tables: ShopTables) -> DataFrame:
    """:func:`analysis_fact` with each customer's spend level and a weekend flag.

    The levels come from a first, narrow pass over the reporting lines (one
    total per customer, cut at the 30th and 90th linear percentiles).  They are then attached to the customers, where the
    join with orders already partitions rows by ``customer_id``, so the wide
    rows are never shuffled by customer to receive their label.
    """
    levels = spend_levels(customer_totals(reporting_lines(tables))).select("customer_id", "customer_spend_level")
    labelled = tables.typed("customers").join(levels, "customer_id", "left")
    fact = analysis_fact(tables, customers=labelled)
    columns = [c for c in fact.columns if c != "customer_spend_level"]
    return (fact.withColumn("weekday", weekend_label("order_purchase_timestamp"))
            .select(*columns, "customer_spend_level", "weekday"))


ORDER_KEYS = ("order_id", "customer_id", "order_status")


def keyed_order_detail(tables: ShopTables, clean: bool = True) -> DataFrame:
    """Order detail over orders with all keys present.

    With ``clean`` the missing delivery times are filled with the sentinel
    and short customer zips padded, as the stored clean table has them.
    """
    orders = drop_null_keys(tables.typed("orders"), ORDER_KEYS)
    customers = tables.typed("customers")
    if clean:
        orders = fill_sentinel_dates(orders)
        customers = pad_customer_zips(customers)
    return order_detail(orders, tables.typed("payments"), customers, tables.typed("items"))


def detail_order_totals(detail: DataFrame) -> DataFrame:
    """Per order, ``total_order_value`` = sum of ``payment_value`` over its detail rows."""
    return detail.groupBy("order_id").agg(F.sum("payment_value").cast(MONEY_SUM).alias("total_order_value"))


def outlier_orders(totals: DataFrame, low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Orders whose total is at or below the ``low`` or at or above the ``high`` percentile.

    Percentiles are actual totals at position ceil(p * n) over the orders
    that have a total; a NULL total is never an outlier.  ``totals`` is read
    several times: save it first.
    """
    cuts = discrete_percentiles(totals, "total_order_value", [low, high])
    bounds = cuts.agg(F.max(F.when(F.col("probability") == low, F.col("value"))).alias("_lo"),
                      F.max(F.when(F.col("probability") == high, F.col("value"))).alias("_hi"))
    v = F.col("total_order_value")
    return (totals.crossJoin(F.broadcast(bounds))
            .where((v <= F.col("_lo")) | (v >= F.col("_hi")))
            .select("order_id", "total_order_value"))


def clean_order_detail(tables: ShopTables) -> DataFrame:
    """The clean order detail with every row of outlier orders removed."""
    detail = keyed_order_detail(tables, clean=True)
    outliers = outlier_orders(checkpointed(detail_order_totals(detail))).select("order_id")
    return detail.join(outliers, "order_id", "left_anti").select(*detail.columns)
