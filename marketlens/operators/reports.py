"""Seller, product, customer, delivery and month reports.

Most reports read the reporting wide table, whose rows repeat once per review
and payment of an order.  Their "orders" are therefore row counts and their
revenue is inflated by those repeats; that is the report as the business
defined it.  For true figures pass order lines instead (see
:func:`seller_revenue_by_line`).

Lines with a column ``n_rows`` (how many rows of the wide table each stands
for) give the same figures without multiplying rows first.

Every report is one grouped aggregate, combined map-side before its shuffle,
so a seller or product holding a large share of the rows costs one partial
row per task.  Money is summed as exact decimals and rounded half up once at
the end; rounded means divide the exact sum by the count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.dates import calendar_days
from marketlens.functions.numbers import rounded_mean
from marketlens.operators.quantiles import linear_percentiles
from marketlens.session import checkpointed

MONEY_SUM = T.DecimalType(28, 2)


def row_count(fact: DataFrame, column: str | None = None) -> Column:
    """Rows that ``fact`` stands for, only those with a value in ``column`` if given."""
    if "n_rows" not in fact.columns:
        return F.count(column or F.lit(1))
    known = F.col("n_rows") if column is None else F.when(F.col(column).isNotNull(), F.col("n_rows"))
    return F.coalesce(F.sum(known), F.lit(0))


def price_total(fact: DataFrame) -> Column:
    """Exact sum of ``price`` over the rows that ``fact`` stands for."""
    if "n_rows" not in fact.columns:
        return F.sum("price").cast(MONEY_SUM)
    return F.sum(F.col("price") * F.col("n_rows").cast(T.DecimalType(18, 0))).cast(MONEY_SUM)


def mean_score(fact: DataFrame) -> Column:
    """Mean review score over the rows that ``fact`` stands for."""
    if "n_rows" not in fact.columns:
        return F.avg("review_score")
    return F.try_divide(F.sum("score_total"), F.sum("score_rows"))


def price_deviation(fact: DataFrame) -> Column:
    """Sample deviation of ``price`` over the rows that ``fact`` stands for.

    Weighted rows are summed as exact decimals, so no digits are lost before the difference.
    """
    if "n_rows" not in fact.columns:
        return F.stddev_samp(F.col("price").cast("double"))
    weight, n = F.col("n_rows").cast(T.DecimalType(18, 0)), row_count(fact, "price").cast("double")
    squares = F.sum(F.col("price") * F.col("price") * weight).cast("double")
    total = price_total(fact).cast("double")
    return F.when(n > 1, F.sqrt(F.greatest(F.lit(0.0), squares - total * total / n) / (n - 1)))


def seller_revenue(fact: DataFrame) -> DataFrame:
    """Summed price per seller, largest first."""
    return (fact.groupBy("seller_id").agg(price_total(fact).alias("total_revenue"))
            .orderBy(F.desc("total_revenue"), "seller_id"))


def seller_revenue_by_line(lines: DataFrame) -> DataFrame:
    """True revenue per seller over order lines: each line's price once, and the line count."""
    return (lines.groupBy("seller_id").agg(F.sum("price").cast(MONEY_SUM).alias("total_revenue"),
                                           F.count(F.lit(1)).alias("n_lines"))
            .orderBy(F.desc("total_revenue"), "seller_id"))


def seller_review_scores(fact: DataFrame) -> DataFrame:
    """Mean review score per seller over the rows (repeats weight it), best first."""
    return (fact.groupBy("seller_id").agg(mean_score(fact).alias("score"))
            .orderBy(F.desc_nulls_last("score"), "seller_id"))


def seller_performance(fact: DataFrame) -> DataFrame:
    """Per seller: revenue (4 decimals), mean score (1 decimal) and row count.

    Ordered by revenue, then score, both descending.
    """
    return (fact.groupBy("seller_id").agg(
        F.round(price_total(fact), 4).cast(MONEY_SUM).alias("total_revenue"),
        F.round(mean_score(fact), 1).alias("avg_review_score"),
        row_count(fact, "order_id").alias("orders_count"))
        .orderBy(F.desc("total_revenue"), F.desc_nulls_last("avg_review_score"), "seller_id"))


def customer_order_counts(fact: DataFrame) -> DataFrame:
    """Rows per customer id, most first."""
    return (fact.groupBy("customer_id").agg(row_count(fact).alias("count"))
            .orderBy(F.desc("count"), "customer_id"))


def customer_totals(fact: DataFrame) -> DataFrame:
    """Per customer: rows, total spend in whole units, mean row price (2 decimals), in no order.

    ``AOV`` is a mean row price, not a mean order value.
    """
    return (fact.groupBy("customer_id").agg(
        row_count(fact, "order_id").alias("total_orders"),
        F.round(price_total(fact), 0).cast(T.DecimalType(28, 0)).alias("total_spent"),
        rounded_mean(price_total(fact), row_count(fact, "price"), 2).alias("AOV")))


def customer_spending(fact: DataFrame) -> DataFrame:
    """:func:`customer_totals` by spend, descending."""
    return customer_totals(fact).orderBy(F.desc_nulls_last("total_spent"), "customer_id")


def top_products(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most rows; ties at the cut go to the smaller id."""
    return (fact.groupBy("product_id").agg(row_count(fact, "order_id").alias("total_units_sold"))
            .orderBy(F.desc("total_units_sold"), "product_id").limit(k))


def top_customers(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest summed price; ties go to the smaller id."""
    return (fact.groupBy("customer_id").agg(price_total(fact).alias("total_spend"))
            .orderBy(F.desc_nulls_last("total_spend"), "customer_id").limit(k))


def product_metrics(fact: DataFrame) -> DataFrame:
    """Per product: rows, revenue (2 decimals), mean price (0 decimals), sorted seller list."""
    return (fact.groupBy("product_id").agg(
        row_count(fact, "order_id").alias("total_sales"),
        F.round(price_total(fact), 2).cast(MONEY_SUM).alias("total_revenue"),
        rounded_mean(price_total(fact), row_count(fact, "price"), 0).alias("avg_price"),
        F.sort_array(F.collect_set("seller_id")).alias("sellers_list"))
        .orderBy(F.desc("total_sales"), "product_id"))


def customer_retention(fact: DataFrame, keys: tuple[str, ...] = ("customer_id", "order_id")) -> DataFrame:
    """Per ``keys``: first and last purchase, rows, mean price (0 decimals), days between.

    With the default keys each group is one order, so ``days_diff`` is 0.
    Earliest and latest come from ``min`` and ``max``, which need no sort.
    """
    ts = F.col("order_purchase_timestamp")
    return (fact.groupBy(*keys).agg(
        F.min(ts).alias("first_purchase_date"), F.max(ts).alias("last_purchase_date"),
        row_count(fact).alias("total_orders"),
        rounded_mean(price_total(fact), row_count(fact, "price"), 0).alias("aov"))
        .withColumn("days_diff", calendar_days("first_purchase_date", "last_purchase_date"))
        .orderBy("total_orders", *keys))


def repeat_customers(fact: DataFrame, person: str = "customer_unique_id") -> DataFrame:
    """Persons with more than one distinct order: first and last purchase, days between."""
    ts = F.col("order_purchase_timestamp")
    return (fact.groupBy(person).agg(
        F.min(ts).alias("first_purchase_date"), F.max(ts).alias("last_purchase_date"),
        F.count_distinct("order_id").alias("total_orders"),
        rounded_mean(price_total(fact), row_count(fact, "price"), 0).alias("aov"))
        .where(F.col("total_orders") > 1)
        .select(person, "first_purchase_date", "last_purchase_date", "total_orders", "aov",
                calendar_days("first_purchase_date", "last_purchase_date").alias("days_diff"))
        .orderBy(F.desc("total_orders"), person))


def retention_over(retention: DataFrame, column: str = "total_orders", n: int = 1) -> DataFrame:
    """Retention rows whose ``column`` exceeds ``n``, largest first."""
    keys = [c for c in ("customer_id", "customer_unique_id", "order_id") if c in retention.columns]
    return retention.where(F.col(column) > n).orderBy(F.desc(column), *keys)


def category_revenue_english(details: DataFrame, translations: DataFrame) -> DataFrame:
    """Summed line price per category with its English name, highest first.

    Categories without a translation keep a NULL English name; the NULL
    category is one row.
    """
    names = translations.select("product_category_name", "product_category_name_english")
    return (details.groupBy("product_category_name")
            .agg(F.sum("price").cast(MONEY_SUM).alias("total_sales"))
            .join(names, "product_category_name", "left")
            .select("product_category_name", "product_category_name_english", "total_sales")
            .orderBy(F.desc_nulls_last("total_sales"), "product_category_name"))


def spend_levels(spending: DataFrame, cuts: tuple[float, float] = (0.3, 0.9)) -> DataFrame:
    """Each customer labelled low, medium or high by total spend.

    Cut-offs are linear percentiles of ``total_spent`` over customers.  Below
    the first is 'low', below the second 'medium', anything else (a NULL
    total too) 'high'.
    """
    # Computed once, then read for the cut-offs and for the labels.
    spending = checkpointed(spending.select("customer_id", "total_spent"))
    p = linear_percentiles(spending, "total_spent", list(cuts))
    cut_row = p.agg(F.max(F.when(F.col("probability") == cuts[0], F.col("value"))).alias("_low"),
                    F.max(F.when(F.col("probability") == cuts[1], F.col("value"))).alias("_high"))
    spent = F.col("total_spent").cast("double")
    level = (F.when(spent < F.col("_low"), F.lit("low"))
             .when(spent < F.col("_high"), F.lit("medium"))
             .otherwise(F.lit("high")))
    return (spending.select("customer_id", "total_spent").crossJoin(F.broadcast(cut_row))
            .select("customer_id", "total_spent", level.alias("customer_spend_level")))


def spend_level_counts(enriched: DataFrame) -> DataFrame:
    """Rows (not customers) per spend level."""
    return (enriched.groupBy("customer_spend_level").agg(row_count(enriched).alias("n_rows"))
            .orderBy("customer_spend_level"))


def _monthly(fact: DataFrame, by_year: bool) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    keys = ([F.year(ts).alias("year")] if by_year else []) + [F.month(ts).alias("month")]
    return fact.groupBy(*keys).agg(
        row_count(fact, "order_id").alias("total_orders"),
        F.round(price_total(fact), 4).alias("total_revenue"),
        rounded_mean(price_total(fact), row_count(fact, "price"), 2).alias("average_revenue_per_order"),
        F.round(price_deviation(fact), 4).alias("variability_price_order"),
        F.round(F.min("price"), 2).alias("min_price_order"),
        F.round(F.max("price"), 2).alias("max_price_order"))


def monthly_sales(fact: DataFrame, by_year: bool = False) -> DataFrame:
    """Per month number (years merged unless ``by_year``): rows, revenue, price spread.

    Revenue is rounded to 4 decimals, mean, minimum and maximum price to 2,
    and the sample deviation of price to 4; all returned as doubles.
    """
    keys = ["year", "month"] if by_year else ["month"]
    m = _monthly(fact, by_year)
    doubles = ["total_revenue", "average_revenue_per_order", "variability_price_order",
               "min_price_order", "max_price_order"]
    return m.select(*keys, "total_orders", *[F.col(c).cast("double").alias(c) for c in doubles]).orderBy(*keys)


def monthly_running_totals(fact: DataFrame) -> DataFrame:
    """Running totals of the monthly report's rounded revenue and row counts.

    The window runs over the monthly rows (one per month), not over the fact
    rows, so its single ordered partition holds at most twelve rows.  Sums
    of the rounded revenues are exact decimals.
    """
    m = _monthly(fact, by_year=False)
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (m.select("month", "total_revenue", "total_orders",
                     F.sum("total_revenue").over(w).alias("cummulative_revenue"),
                     F.sum("total_orders").over(w).alias("cummulative_orders"))
            .select("month", F.col("total_revenue").cast("double").alias("total_revenue"), "total_orders",
                    F.col("cummulative_revenue").cast("double").alias("cummulative_revenue"),
                    "cummulative_orders")
            .orderBy("month"))


def seller_zip_revenue(fact: DataFrame) -> DataFrame:
    """Per seller zip: mean seller coordinates (one centroid, so the same in all its rows) and summed price."""
    return fact.groupBy("seller_zip_code_prefix").agg(
        F.avg("seller_geo_lat_mean").alias("lat"), F.avg("seller_geo_lng_mean").alias("lon"),
        price_total(fact).alias("total_spent"))


def revenue_intensity(zip_revenue: DataFrame, p: float = 0.95,
                      scaled_range: tuple[float, float] = (0.1, 1.0)) -> DataFrame:
    """Two plotting measures per seller zip.

    ``clipped`` is revenue limited to [0, p-th linear percentile];
    ``scaled`` is min-max scaled revenue limited to ``scaled_range``, NULL
    when all revenues are equal.  A NULL revenue gives NULL for both.
    """
    # Computed once, then read for the percentile, the extremes and the rows.
    zip_revenue = checkpointed(zip_revenue)
    pct = linear_percentiles(zip_revenue, "total_spent", [p]).select(F.col("value").alias("_p"))
    extremes = zip_revenue.agg(F.min("total_spent").cast("double").alias("_min"),
                               F.max("total_spent").cast("double").alias("_max"))
    x = F.col("total_spent").cast("double")
    clipped = F.when(x.isNull(), None).otherwise(F.least(F.greatest(x, F.lit(0.0)), F.col("_p")))
    scaled_raw = F.try_divide(x - F.col("_min"), F.col("_max") - F.col("_min"))
    lo, hi = scaled_range
    scaled = (F.when(x.isNull() | (F.col("_max") == F.col("_min")), None)
              .otherwise(F.least(F.greatest(scaled_raw, F.lit(lo)), F.lit(hi))))
    return (zip_revenue.crossJoin(F.broadcast(pct)).crossJoin(F.broadcast(extremes))
            .select("seller_zip_code_prefix", "lat", "lon", clipped.alias("clipped"), scaled.alias("scaled")))


def delivered_order_days(orders: DataFrame) -> DataFrame:
    """Orders with status 'delivered' and their whole calendar days to deliver."""
    return (orders.where(F.col("order_status") == "delivered")
            .select("order_id", "order_purchase_timestamp", "order_delivered_customer_date",
                    calendar_days("order_purchase_timestamp", "order_delivered_customer_date")
                    .alias("day_to_deliver")))


def seller_delivery_performance(lines: DataFrame) -> DataFrame:
    """Per seller, how many delivered orders arrived after the estimated date.

    Over order lines, each delivered order with a delivery time counts once
    per seller however many of its lines that seller sold.  An order is late
    when its delivery date falls after the estimated date; ``mean_days_late``
    is the mean of whole calendar days late over the late orders.
    """
    late_days = calendar_days("order_estimated_delivery_date", "order_delivered_customer_date")
    orders = (lines.where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
              .select("seller_id", "order_id", late_days.alias("days_late")).distinct())
    late = F.col("days_late") > 0
    return (orders.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(late).alias("late_orders"),
        (F.sum(F.when(late, F.col("days_late"))).cast("double") / F.count_if(late)).alias("mean_days_late"))
        .select("seller_id", "delivered_orders", "late_orders",
                (F.col("late_orders") / F.col("delivered_orders")).alias("late_share"), "mean_days_late")
        .orderBy(F.desc("late_share"), "seller_id"))


def delivery_stats(days: DataFrame, late_after: int = 30) -> DataFrame:
    """Mean, sample deviation, extremes of delivery days, and deliveries over ``late_after`` days."""
    d = F.col("day_to_deliver")
    return days.where(d.isNotNull()).agg(
        (F.sum(d).cast("double") / F.count(d)).alias("mean_days"),
        F.stddev_samp(d.cast("double")).alias("stddev_days"),
        F.min(d).alias("min_days"), F.max(d).alias("max_days"),
        F.count_if(d > late_after).alias("n_late"))


def slowest_deliveries(days: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest delivery-day values, repeats kept; that column only."""
    return (days.where(F.col("day_to_deliver").isNotNull()).select("day_to_deliver")
            .orderBy(F.desc("day_to_deliver")).limit(k))


def category_units(details: DataFrame) -> DataFrame:
    """Lines per product category, most first; the NULL category counts 0."""
    return (details.groupBy("product_category_name")
            .agg(F.count("product_category_name").alias("total_sales"))
            .orderBy(F.desc("total_sales"), "product_category_name"))


def category_revenue(details: DataFrame) -> DataFrame:
    """Summed line price per product category, highest first."""
    return (details.groupBy("product_category_name")
            .agg(F.sum("price").cast(MONEY_SUM).alias("total_sales"))
            .orderBy(F.desc_nulls_last("total_sales"), "product_category_name"))


def order_totals(detail: DataFrame) -> DataFrame:
    """Per order, the sum of ``payment_value`` over its detail rows, largest first.

    In the order detail a payment repeats once per line, so this is the
    total as that table states it; NULL for an order without payments.
    """
    return (detail.groupBy("order_id").agg(F.sum("payment_value").cast(MONEY_SUM).alias("total_order_value"))
            .orderBy(F.desc_nulls_last("total_order_value"), "order_id"))


def order_totals_from_payments(payments: DataFrame) -> DataFrame:
    """True per-order totals: each payment row once, and the number of rows."""
    return payments.groupBy("order_id").agg(F.sum("payment_value").cast(MONEY_SUM).alias("total_paid"),
                                            F.count(F.lit(1)).alias("n_payments"))


def cohort_retention(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Buyers of each first-purchase month, followed over the months: buyers, orders, revenue and retention.

    A buyer is a ``customer_unique_id``; of several for one customer id the smallest counts.  Orders
    count whatever their status, if they have a known customer and a line.  Orders are reduced to one
    row per buyer and month before months are compared, so a buyer's window holds at most one row per month.
    """
    buyers = (customers.where(F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull())
              .groupBy("customer_id").agg(F.min("customer_unique_id").alias("_buyer")))
    sales = items.groupBy("order_id").agg(F.sum("price").cast(MONEY_SUM).alias("_revenue"))
    months = (orders.join(buyers, "customer_id").join(sales, "order_id")
              .groupBy("_buyer", F.trunc("order_purchase_timestamp", "month").alias("_month"))
              .agg(F.count(F.lit(1)).alias("_orders"), F.sum("_revenue").alias("_revenue")))
    months = months.withColumn("cohort_month", F.min("_month").over(Window.partitionBy("_buyer")))
    since = F.months_between("_month", "cohort_month").cast("int")
    cohorts = (months.groupBy("cohort_month", since.alias("months_since"))
               .agg(F.count(F.lit(1)).alias("buyers"), F.sum("_orders").alias("orders"),
                    F.sum("_revenue").cast(MONEY_SUM).alias("revenue")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return (cohorts.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "cohort_size", "buyers", "orders", "revenue",
                    (F.col("buyers") / F.col("cohort_size")).alias("retention")))


def shipping_lanes(lines: DataFrame) -> DataFrame:
    """Freight, weight, distance and delivery time from each seller state to each customer state.

    ``lines`` are order lines with ``distance_km``.  States are compared in upper case without
    surrounding white space.  Lines of orders that were not delivered count in all but ``mean_days``.
    """
    def state(column: str) -> Column:
        return F.upper(F.regexp_replace(column, r"(?U)^\s+|\s+$", "")).alias(column)

    days = F.when(F.col("order_status") == "delivered",
                  calendar_days("order_purchase_timestamp", "order_delivered_customer_date"))
    lanes = (lines.groupBy(state("seller_state"), state("customer_state"))
             .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("freight_value").cast(MONEY_SUM).alias("total_freight"),
                  (F.coalesce(F.sum("product_weight_g"), F.lit(0)) / 1000).alias("total_kg"),
                  F.avg("distance_km").alias("mean_km"), F.avg(days).alias("mean_days")))
    return lanes.select("seller_state", "customer_state", "n_lines", "total_freight", "total_kg",
                        F.try_divide(F.col("total_freight").cast("double"), "total_kg").alias("freight_per_kg"),
                        "mean_km", "mean_days")
