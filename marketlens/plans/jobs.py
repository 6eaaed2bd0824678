"""Runnable jobs: one function per report or dataset, each ``(spark, folder)``.

``folder`` holds the raw export (one Parquet dataset per table, named as in
``marketlens.schemas.EXPORT_NAMES``).  Every job returns a DataFrame; jobs
that land a dataset (typed copies, quarantines, wide tables) write it first,
overwriting, and return the dataset as read back.  Their output location is
an argument, by default a folder under the session's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import weekend_label
from marketlens.functions.geo import haversine
from marketlens.functions.numbers import parse_number
from marketlens.operators import (baskets, cities, cleaning, distributions, forecast, geo, hubs, joins, profiling, quantiles, ranking,
                                  reconciliation, reports, reviews, sales)
from marketlens.plans import facts
from marketlens.plans.validation import typing_report, validation_failures
from marketlens.schemas import EXPORT_NAMES, PRODUCT_MEASURES, SCHEMAS
from marketlens.session import checkpointed, output_path
from marketlens.sources import discovery, sinks
from marketlens.sources.tables import ShopTables, load_tables

RAW_ORDER = ("orders", "customers", "items", "sellers", "products", "geolocation", "reviews", "payments",
             "translations")

DELIVERY_PROBABILITIES = (0.25, 0.5, 0.75)
SAMPLE_SEED = 42
FORECAST_CUTOFF = "2018-07-01 00:00:00"
DEMAND_CUTOFF = "2018-07-02"


def _tables(spark: SparkSession, folder: str) -> ShopTables:
    return load_tables(spark, folder)


def _landing(spark: SparkSession, folder: str, *parts: str) -> str:
    """Default location of a landed dataset: one for each export folder, so runs on others keep theirs."""
    return output_path(spark, hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16], *parts)


def _raw_by_export_name(t: ShopTables) -> dict[str, DataFrame]:
    return {EXPORT_NAMES[name]: t.raw(name) for name in RAW_ORDER}


# -- sources and sinks -------------------------------------------------------

def load_typed_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Bind the nine raw tables to their fixed schemas, land typed copies, report.

    One typed Parquet dataset per table is written (overwritten) under
    ``output``; the report has rows read and values that failed typing.
    """
    t = _tables(spark, folder)
    output = output or _landing(spark, folder, "typed")
    reports_ = []
    for name in RAW_ORDER:
        sinks.write_parquet(t.typed(name), f"{output}/{EXPORT_NAMES[name]}", codec="snappy")
        reports_.append(typing_report(t.raw(name), SCHEMAS[name], EXPORT_NAMES[name]))
    return profiling.union_all(reports_)


def typed_table_validation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Quarantine raw rows that break the fixed schemas, one row per broken rule."""
    t = _tables(spark, folder)
    failures = profiling.union_all([validation_failures(t.raw(name), SCHEMAS[name], EXPORT_NAMES[name])
                                 for name in RAW_ORDER])
    return sinks.write_and_reload(failures, output or _landing(spark, folder, "quarantine", "typed_table_validation"))


def discover_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of every raw table with its position and inferred type."""
    t = _tables(spark, folder)
    return discovery.discover_schemas(spark, {EXPORT_NAMES[n]: t.path(n) for n in RAW_ORDER})


def customer_table_roundtrip(spark: SparkSession, folder: str, table_name: str = "customers",
                             database: str = "marketlens") -> DataFrame:
    """Save one row per customer id as a managed table, then read it back with SQL.

    The table lives in ``database``, created under the shared folder when the
    catalog does not have it yet.
    """
    customers = cleaning.dedupe_by_key(_tables(spark, folder).typed("customers"), "customer_id")
    sinks.ensure_database(spark, database, output_path(spark, "catalog", f"{database}-{uuid.uuid4().hex}"))
    name = f"`{database}`.`{table_name}`"
    sinks.save_table(customers, name)
    return sinks.query_table(spark, f"SELECT customer_id, customer_unique_id, customer_zip_code_prefix, "
                                    f"customer_city, customer_state FROM {name}")


# -- wide tables ---------------------------------------------------------------

def order_fact(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build the cleaned wide order table and write it as gzip Parquet."""
    fact = facts.order_fact(_tables(spark, folder))
    return sinks.write_and_reload(fact, output or _landing(spark, folder, "order_fact"))


def analysis_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The reporting wide table from uncleaned inputs."""
    return facts.analysis_fact(_tables(spark, folder))


def enriched_fact(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The reporting table with spend levels and weekend flags, written as gzip Parquet."""
    fact = facts.enriched_fact(_tables(spark, folder))
    return sinks.write_and_reload(fact, output or _landing(spark, folder, "enriched_fact"))


def clean_order_detail(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The clean order detail without outlier orders, written as gzip Parquet."""
    detail = facts.clean_order_detail(_tables(spark, folder))
    return sinks.write_and_reload(detail, output or _landing(spark, folder, "clean_order_detail"))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order line with its order, customer, seller and product."""
    return facts.lines_of(_tables(spark, folder))


def order_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its payments, customer and lines (left joins)."""
    t = _tables(spark, folder)
    return joins.order_detail(t.typed("orders"), t.typed("payments"), t.typed("customers"), t.typed("items"))


def product_details(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line's customer, price, freight and category."""
    t = _tables(spark, folder)
    return joins.product_details(t.typed("orders"), t.typed("items"), t.typed("products"))


# -- cleaning ------------------------------------------------------------------

def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with well-formed order ids, exact duplicates removed."""
    return cleaning.clean_reviews(_tables(spark, folder).typed("reviews"))


def review_key_rejects(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Quarantine review rows with a missing or malformed order id, with the reason."""
    rejects = cleaning.review_key_rejects(_tables(spark, folder).raw("reviews"))
    return sinks.write_and_reload(rejects, output or _landing(spark, folder, "quarantine", "review_key_rejects"))


def dedupe_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer id (fixed survivor), with row counts before and after."""
    customers = _tables(spark, folder).typed("customers")
    return cleaning.dedupe_with_counts(customers, "customer_id",
                                       ["customer_unique_id", "customer_zip_code_prefix", "customer_city",
                                        "customer_state"])


def parse_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reviews with an integer score; rows whose score is not a number dropped."""
    return cleaning.parse_review_scores(_tables(spark, folder).raw("reviews"))


def fill_sentinel_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with missing delivery times set to 9999-12-31."""
    return cleaning.fill_sentinel_dates(_tables(spark, folder).typed("orders"))


def impute_products_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Products with missing measures filled by each measure's mode."""
    return cleaning.impute_mode(_tables(spark, folder).typed("products"), PRODUCT_MEASURES)


def impute_products_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Products with missing measures filled by each measure's truncated mean."""
    return cleaning.impute_mean(_tables(spark, folder).typed("products"), PRODUCT_MEASURES)


def _city_tables(t: ShopTables) -> dict[str, tuple[DataFrame, str]]:
    return {EXPORT_NAMES["customers"]: (t.typed("customers"), "customer_city"),
            EXPORT_NAMES["sellers"]: (t.typed("sellers"), "seller_city"),
            EXPORT_NAMES["geolocation"]: (t.typed("geolocation"), "geolocation_city")}


def fold_city_accents(spark: SparkSession, folder: str) -> DataFrame:
    """City names of customers, sellers and geo points with accents folded."""
    tables = _city_tables(_tables(spark, folder))
    return cleaning.fold_city_accents({k: v[0] for k, v in tables.items()}, {k: v[1] for k, v in tables.items()})


def city_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct city spellings before and after accent folding, per table."""
    return profiling.distinct_counts(_city_tables(_tables(spark, folder)))


# -- locations -----------------------------------------------------------------

def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """One location per zip prefix."""
    return geo.zip_centroids(_tables(spark, folder).typed("geolocation"))


def zip_state_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """One location per zip prefix and state."""
    return geo.zip_state_centroids(_tables(spark, folder).typed("geolocation"))


def shipping_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Seller-to-customer distance of every order line, in km and miles."""
    t = _tables(spark, folder)
    return geo.shipping_distance(facts.lines_of(t), geo.zip_centroids(t.typed("geolocation")))


def complete_zip_locations(spark: SparkSession, folder: str) -> DataFrame:
    """A location for every customer and seller zip, borrowed from the nearest number where none is known."""
    t = _tables(spark, folder)
    zips = (t.typed("customers").select(F.col("customer_zip_code_prefix").alias("zip_code_prefix"))
            .unionByName(t.typed("sellers").select(F.col("seller_zip_code_prefix").alias("zip_code_prefix"))))
    return geo.nearest_zip_locations(zips, t.typed("geolocation"))


def unified_cities(spark: SparkSession, folder: str) -> DataFrame:
    """One common name for every spelling of a city in customers, sellers and geo points."""
    t = _tables(spark, folder)
    columns = {"customers": ("customer_state", "customer_city", "customer_zip_code_prefix"),
               "sellers": ("seller_state", "seller_city", "seller_zip_code_prefix"),
               "geolocation": ("geolocation_state", "geolocation_city", "geolocation_zip_code_prefix")}
    return cities.unified_cities([t.typed(name).select(*[F.col(c).alias(a) for c, a in zip(found, ("state", "city", "zip"))])
                                  for name, found in columns.items()])


def delivery_hubs(spark: SparkSession, folder: str, most: int = 10) -> DataFrame:
    """Places for ``most`` delivery hubs near the customers, and the hub that serves each zip."""
    t = _tables(spark, folder)
    home = t.typed("customers").groupBy("customer_id").agg(F.min("customer_zip_code_prefix").alias("zip_code_prefix"))
    demand = (t.typed("orders").select("customer_id").join(home, "customer_id")
              .groupBy("zip_code_prefix").agg(F.count(F.lit(1)).alias("n_orders")))
    return hubs.delivery_hubs(demand.join(geo.nearest_zip_locations(demand, t.typed("geolocation")), "zip_code_prefix"), most)


def unmatched_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and seller zips of the reporting table that found no location.

    The reporting table's review and payment joins never remove or change a
    line's location, so the lines with their locations give the same zips
    without multiplying rows first.
    """
    t = _tables(spark, folder)
    located = geo.attach_locations(facts.lines_of(t), geo.zip_state_centroids(t.typed("geolocation")))
    return profiling.unmatched_zips(located)


# -- profiling -----------------------------------------------------------------

def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every raw table."""
    return profiling.row_counts(_raw_by_export_name(_tables(spark, folder)))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per column of every raw table."""
    return profiling.null_counts(_raw_by_export_name(_tables(spark, folder)))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated key values in the tables whose keys should be unique."""
    t = _tables(spark, folder)
    keyed = {"customers": "customer_id", "orders": "order_id", "sellers": "seller_id",
             "products": "product_id", "reviews": "review_id"}
    return profiling.duplicate_keys({EXPORT_NAMES[n]: (t.raw(n), k) for n, k in keyed.items()})


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per customer state, order status and payment type."""
    t = _tables(spark, folder)
    return profiling.value_frequencies([(t.raw("customers"), "customer_state"), (t.raw("orders"), "order_status"),
                                        (t.raw("payments"), "payment_type")])


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation and extremes of the numeric columns of lines, payments, products."""
    t = _tables(spark, folder)
    return profiling.describe_columns({EXPORT_NAMES[n]: t.typed(n) for n in ("items", "payments", "products")})


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and lines that find no partner, per check."""
    t = _tables(spark, folder)
    return joins.join_coverage(t.typed("orders"), t.typed("customers"), t.typed("items"), t.typed("products"),
                               t.typed("sellers"))


def rows_with_null(spark: SparkSession, folder: str) -> DataFrame:
    """Unapproved orders, unparseable review scores and detail rows without a price."""
    t = _tables(spark, folder)
    none = F.lit(None).cast("string")
    unapproved = (t.typed("orders").where(F.col("order_approved_at").isNull())
                  .select(F.lit("unapproved_order").alias("check_name"), "order_id", none.alias("review_id")))
    unparseable = (t.raw("reviews").where(parse_number(F.col("review_score").cast("string")).isNull())
                   .select(F.lit("unparseable_score").alias("check_name"), "order_id", "review_id"))
    no_price = (order_detail(spark, folder).where(F.col("price").isNull())
                .select(F.lit("no_price").alias("check_name"), "order_id", none.alias("review_id")))
    return unapproved.unionByName(unparseable).unionByName(no_price)


# -- totals, quantiles and distributions ----------------------------------------

def _keyed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Payment totals per order, saved, as every use reads them several times."""
    return checkpointed(facts.detail_order_totals(facts.keyed_order_detail(_tables(spark, folder), clean=False)))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-order payment totals over the raw order detail."""
    return reports.order_totals(order_detail(spark, folder))


def order_totals_from_payments(spark: SparkSession, folder: str) -> DataFrame:
    """True per-order totals straight from payments."""
    return reports.order_totals_from_payments(_tables(spark, folder).typed("payments"))


def outlier_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose detail payment total is at or beyond the 1st or 99th percentile."""
    return facts.outlier_orders(_keyed_totals(spark, folder))


def exact_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 1st and 99th percentiles of per-order totals, as actual totals."""
    return quantiles.discrete_percentiles(_keyed_totals(spark, folder), "total_order_value", [0.01, 0.99])


def order_total_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of per-order totals."""
    totals = _keyed_totals(spark, folder)
    return quantiles.summary_with_quartiles(totals, "total_order_value")


def _delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivered_order_days(_tables(spark, folder).typed("orders"))


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles (rank error 1%) of delivery days and order totals."""
    days = quantiles.approx_quantiles(_delivery_days(spark, folder), "day_to_deliver", DELIVERY_PROBABILITIES)
    totals = quantiles.approx_quantiles(_keyed_totals(spark, folder), "total_order_value", DELIVERY_PROBABILITIES)
    return (days.select(F.lit("delivery_days").alias("measure"), "probability", "value")
            .unionByName(totals.select(F.lit("order_total").alias("measure"), "probability", "value")))


def interpolated_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Linear 30th, 90th and 95th percentiles of customer spend and seller-zip revenue."""
    fact = _reporting_lines(spark, folder)
    probs = [0.3, 0.9, 0.95]
    spend = quantiles.linear_percentiles(checkpointed(reports.customer_totals(fact).select("total_spent")), "total_spent", probs)
    zips = quantiles.linear_percentiles(checkpointed(reports.seller_zip_revenue(fact).select("total_spent")), "total_spent", probs)
    return (spend.select(F.lit("customer_total_spent").alias("measure"), "probability", "value")
            .unionByName(zips.select(F.lit("seller_zip_revenue").alias("measure"), "probability", "value")))


def histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histograms of payments, delivery days and order totals around trimming."""
    t = _tables(spark, folder)
    totals = _keyed_totals(spark, folder)
    outliers = facts.outlier_orders(totals)
    kept = totals.join(outliers.select("order_id"), "order_id", "left_anti")
    def series(df: DataFrame, column: str, name: str, bins: int) -> DataFrame:
        return df.select(F.lit(name).alias("series"), F.lit(bins).alias("bins"), F.col(column).alias("v"))

    return distributions.equal_width_histograms(
        series(t.typed("payments"), "payment_value", "payment_value", 50)
        .unionByName(series(_delivery_days(spark, folder), "day_to_deliver", "delivery_days", 30))
        .unionByName(series(totals, "total_order_value", "order_total", 40))
        .unionByName(series(kept, "total_order_value", "order_total_trimmed", 40)))


def sample_order_totals(spark: SparkSession, folder: str, fraction: float = 0.1,
                        seed: int = SAMPLE_SEED) -> DataFrame:
    """Full payment totals of a seeded sample of orders.

    Orders are sampled by key before summing, so a kept order has all of its
    payment rows and its total is never partial.
    """
    payments = _tables(spark, folder).typed("payments")
    kept = distributions.sample_by_key(payments, "order_id", fraction, seed)
    return kept.groupBy("order_id").agg(F.sum("payment_value").cast(reports.MONEY_SUM).alias("total"))


def sampled_delivery_histogram(spark: SparkSession, folder: str, fraction: float = 0.1,
                               seed: int = SAMPLE_SEED) -> DataFrame:
    """Histogram of delivery days over a seeded ten-percent sample of delivered orders."""
    sample = distributions.sample_by_key(_delivery_days(spark, folder), "order_id", fraction, seed)
    return distributions.equal_width_histogram(sample, "day_to_deliver", 30)


# -- delivery --------------------------------------------------------------------

def delivered_order_days(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders with their days to deliver."""
    return _delivery_days(spark, folder)


def delivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of delivery days and the number of deliveries over 30 days."""
    return reports.delivery_stats(_delivery_days(spark, folder))


def slowest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest delivery-day values."""
    return reports.slowest_deliveries(_delivery_days(spark, folder))


def seller_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each seller's delivered orders that arrived late, and mean days late."""
    return reports.seller_delivery_performance(order_lines(spark, folder))


def weekend_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each order tagged as a weekend or weekday purchase."""
    orders = _tables(spark, folder).typed("orders")
    return orders.select("order_id", weekend_label("order_purchase_timestamp").alias("weekday"))


def _lines_with_distance(t: ShopTables, products: DataFrame | None = None) -> DataFrame:
    """Order lines with ``distance_km`` from seller to customer."""
    located = geo.attach_locations(facts.lines_of(t, products), geo.zip_centroids(t.typed("geolocation")))
    return located.withColumn("distance_km", haversine("seller_geo_lat_mean", "seller_geo_lng_mean",
                                                       "customer_geo_lat_mean", "customer_geo_lng_mean"))


def shipping_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Freight, weight, distance and delivery time from seller state to customer state."""
    t = _tables(spark, folder)
    products = cleaning.impute_mode(t.typed("products"), PRODUCT_MEASURES)
    return reports.shipping_lanes(_lines_with_distance(t, products))


def delivery_days_forecast(spark: SparkSession, folder: str, cutoff: str = FORECAST_CUTOFF) -> DataFrame:
    """Days to deliver of orders from ``cutoff`` on, predicted at purchase from earlier deliveries."""
    t = _tables(spark, folder)
    return forecast.forecast_delivery_days(t.typed("orders"), _lines_with_distance(t), cutoff)


def review_score_forecast(spark: SparkSession, folder: str, cutoff: str = FORECAST_CUTOFF) -> DataFrame:
    """Review scores of orders delivered from ``cutoff`` on, predicted at their arrival from earlier orders."""
    t = _tables(spark, folder)
    state = lambda c: F.upper(F.trim(c))
    home = (t.typed("orders").select("order_id", "customer_id")
            .join(t.typed("customers").groupBy("customer_id").agg(F.min(state("customer_state")).alias("_home")), "customer_id"))
    lines = (t.typed("items").join(t.typed("sellers").select("seller_id", state("seller_state").alias("_from")), "seller_id", "left")
             .join(t.typed("products").select("product_id", "product_weight_g"), "product_id", "left")
             .join(home.drop("customer_id"), "order_id", "left")
             .withColumn("same_state", F.col("_home") == F.col("_from")))
    return forecast.forecast_review_scores(t.typed("orders"), lines, t.typed("payments"), cleaning.clean_reviews(t.typed("reviews")), cutoff)


# -- category reports --------------------------------------------------------------

def category_units(spark: SparkSession, folder: str) -> DataFrame:
    """Sold lines per product category."""
    return reports.category_units(product_details(spark, folder))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Summed line price per product category."""
    return reports.category_revenue(product_details(spark, folder))


def category_revenue_english(spark: SparkSession, folder: str) -> DataFrame:
    """Summed line price per product category with its English name."""
    return reports.category_revenue_english(product_details(spark, folder),
                                            _tables(spark, folder).typed("translations"))


def category_demand_forecast(spark: SparkSession, folder: str, cutoff: str = DEMAND_CUTOFF) -> DataFrame:
    """Units that each category will sell in each of the eight weeks from ``cutoff``, a Monday, on."""
    t = _tables(spark, folder)
    sold = (t.typed("items").select("order_id", "product_id")
            .join(t.typed("products").select("product_id", "product_category_name"), "product_id", "left")
            .join(t.typed("orders").select("order_id", F.col("order_purchase_timestamp").alias("sold_at")), "order_id"))
    return forecast.forecast_demand(sold, cutoff)


def category_review_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that buyers use about each product category, with the mean score of their reviews."""
    t = _tables(spark, folder)
    return reviews.category_review_words(cleaning.clean_reviews(t.typed("reviews")), t.typed("items"), t.typed("products"))


# -- buyers, baskets and payments --------------------------------------------------------

def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many buyers of each first-purchase month buy again in later months, and for how much."""
    t = _tables(spark, folder)
    return reports.cohort_retention(t.typed("orders"), t.typed("customers"), t.typed("items"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of products that sold in one order, and how far above chance."""
    # Read by the pairs, the counts per product and the number of baskets: computed once.
    return baskets.products_bought_together(checkpointed(baskets.baskets(_tables(spark, folder).typed("items"))))


def product_suggestions(spark: SparkSession, folder: str, most: int = 10) -> DataFrame:
    """For every buyer the products that others who bought the same things own most often."""
    t = _tables(spark, folder)
    return baskets.product_suggestions(baskets.owned_products(t.typed("orders"), t.typed("customers"), t.typed("items")), most)


def payment_reconciliation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """What each order was charged and what was paid for it; orders that don't balance also go to a dataset of their own.

    The reconciliation is written once to ``output``/all, and its unbalanced orders to ``output``/unbalanced.
    """
    t = _tables(spark, folder)
    output = output or _landing(spark, folder, "payment_reconciliation")
    matched = reconciliation.reconcile_payments(t.typed("orders"), t.typed("items"), t.typed("payments"))
    matched = sinks.write_and_reload(matched, f"{output}/all")
    sinks.write_parquet(matched.where(F.col("outcome") != "balanced"), f"{output}/unbalanced")
    return matched


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sales.sales_fact(t.typed("items"), t.typed("orders"), t.typed("customers"), t.typed("sellers"), t.typed("products"),
                            t.typed("payments"), cleaning.clean_reviews(t.typed("reviews")))


def sales_fact(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every order line once with its share of the payments, written as gzip Parquet; sums over it are true."""
    return sinks.write_and_reload(_sales(spark, folder), output or _landing(spark, folder, "sales_fact"))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by month, category and customer state, alone and in every combination."""
    return sales.sales_cube(_sales(spark, folder))


# -- reports over the reporting wide table ---------------------------------------------

def _reporting_lines(spark: SparkSession, folder: str) -> DataFrame:
    return facts.reporting_lines(_tables(spark, folder))


def seller_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Summed price per seller over the reporting table."""
    return reports.seller_revenue(_reporting_lines(spark, folder))


def seller_revenue_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """True revenue per seller over order lines."""
    return reports.seller_revenue_by_line(order_lines(spark, folder))


def seller_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review score per seller."""
    return reports.seller_review_scores(_reporting_lines(spark, folder))


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, mean review score and rows per seller."""
    return reports.seller_performance(_reporting_lines(spark, folder))


def customer_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting rows per customer."""
    return reports.customer_order_counts(_reporting_lines(spark, folder))


def customer_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, total spend and mean row price per customer."""
    return reports.customer_spending(_reporting_lines(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the most reporting rows."""
    return reports.top_products(_reporting_lines(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest summed price."""
    return reports.top_customers(_reporting_lines(spark, folder))


def product_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, revenue, mean price and sellers per product."""
    return reports.product_metrics(_reporting_lines(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """First and last purchase per customer and order."""
    return reports.customer_retention(_reporting_lines(spark, folder))


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Persons with more than one order, with first and last purchase."""
    return reports.repeat_customers(_reporting_lines(spark, folder))


def spend_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's spend level."""
    return reports.spend_levels(reports.customer_totals(_reporting_lines(spark, folder)))


def spend_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched reporting rows per spend level."""
    lines = _reporting_lines(spark, folder)
    levels = reports.spend_levels(reports.customer_totals(lines)).select("customer_id", "customer_spend_level")
    return reports.spend_level_counts(lines.join(levels, "customer_id"))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales figures with years merged."""
    return reports.monthly_sales(_reporting_lines(spark, folder))


def monthly_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales figures per year and month."""
    return reports.monthly_sales(_reporting_lines(spark, folder), by_year=True)


def monthly_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running monthly revenue and row counts."""
    return reports.monthly_running_totals(_reporting_lines(spark, folder))


def seller_zip_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Mean seller coordinates and summed price per seller zip."""
    return reports.seller_zip_revenue(_reporting_lines(spark, folder))


def revenue_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped and scaled revenue per seller zip."""
    return reports.revenue_intensity(reports.seller_zip_revenue(_reporting_lines(spark, folder)))


def line_price_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every reporting row ranked by price within its seller."""
    return ranking.line_price_rank(_reporting_lines(spark, folder))


def seller_price_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct seller, product, price and price rank."""
    return ranking.seller_price_ranking(_reporting_lines(spark, folder))


def seller_product_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per seller and product with a dense rank within the seller."""
    return ranking.seller_product_ranking(_reporting_lines(spark, folder))
