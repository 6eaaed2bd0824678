"""Sales at their true grain: every order line once, with its share of the payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_SUM = T.DecimalType(28, 2)


def payment_share(paid: Column, part: Column, whole: Column) -> Column:
    """``paid`` times ``part`` / ``whole``, rounded half up to cents; all three are amounts with two decimals, none negative."""
    cents = lambda c: (c * 100).cast(T.DecimalType(19, 0))
    doubled = F.lit(2).cast(T.DecimalType(1, 0)) * cents(whole)
    rounded = F.call_function("floor", (F.lit(2).cast(T.DecimalType(1, 0)) * cents(paid) * cents(part) + cents(whole))
                              .cast(T.DecimalType(38, 0)) / doubled)
    return (rounded.cast(T.DecimalType(28, 0)) / 100).cast(MONEY_SUM)


def sales_fact(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame,
               payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every order line once, with its order, buyer, seller state, category, share of the payments and mean review score.

    An order's payments, each counted once however often it was sent, are divided in proportion to
    price plus freight, or equally where these are all 0.  Cents are kept whole by rounding the
    running share of the first lines (by the text of their number), so shares add up to what was paid.
    ``reviews`` are clean reviews.  Lookups that find nothing give NULLs; no line is lost or repeated.
    """
    # Lookups by product and seller first, so that all joins by order share one partitioning.
    lines = (items.drop("shipping_limit_date")
             .join(products.select("product_id", "product_category_name"), "product_id", "left")
             .join(sellers.select("seller_id", "seller_state"), "seller_id", "left"))
    buyers = customers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"),
                                                  F.min("customer_state").alias("customer_state"))
    bought = (orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
              .join(buyers, "customer_id", "left").drop("customer_id"))
    received = payments.distinct().groupBy("order_id").agg(F.sum("payment_value").cast(MONEY_SUM).alias("_received"))
    scores = reviews.groupBy("order_id").agg(F.avg("review_score").alias("review_score"))
    order = Window.partitionBy("order_id")
    so_far = order.orderBy("order_item_id").rowsBetween(Window.unboundedPreceding, 0)
    value = (F.col("price") + F.col("freight_value")).cast(MONEY_SUM)
    one = F.lit(1).cast(MONEY_SUM)
    weight = F.when(F.sum(value).over(order) > 0, value).otherwise(one)
    lines = lines.withColumn("_weight", weight).withColumns({
        "_all": F.sum("_weight").over(order).cast(MONEY_SUM), "_first": F.sum("_weight").over(so_far).cast(MONEY_SUM)})
    lines = lines.join(bought, "order_id", "left").join(received, "order_id", "left").join(scores, "order_id", "left")
    share = lambda part: payment_share(F.coalesce("_received", F.lit(0).cast(MONEY_SUM)), part, F.col("_all"))
    return lines.select(
        "order_id", "order_item_id", "order_status", "order_purchase_timestamp", "customer_unique_id", "customer_state",
        "seller_id", "seller_state", "product_id", "product_category_name", "price", "freight_value",
        (share(F.col("_first")) - share(F.col("_first") - F.col("_weight"))).cast(MONEY_SUM).alias("paid"), "review_score")


def sales_cube(sales: DataFrame) -> DataFrame:
    """Lines, distinct orders and buyers, revenue and payments by month, category and state, in every combination.

    ``by_month``, ``by_category`` and ``by_state`` tell which dimensions a row uses; NULL in a used
    one is a value of its own.  Lines are first summed per order, buyer and combination of all three.
    """
    names = {"by_month": "purchase_month", "by_category": "product_category_name", "by_state": "customer_state"}
    per_order = (sales.select("order_id", "customer_unique_id", F.to_date(F.trunc("order_purchase_timestamp", "month")).alias("purchase_month"),
                              "product_category_name", "price", "paid",
                              F.upper(F.regexp_replace("customer_state", r"(?U)^\s+|\s+$", "")).alias("customer_state"))
                 .groupBy(*names.values(), "order_id", "customer_unique_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"), F.sum("paid").alias("paid")))
    cube = per_order.cube(*names.values()).agg(
        *[(F.grouping(c) == 0).alias(used) for used, c in names.items()],
        F.sum("lines").alias("n_lines"), F.count_distinct("order_id").alias("n_orders"), F.count_distinct("customer_unique_id").alias("n_buyers"),
        F.sum("price").cast(MONEY_SUM).alias("revenue"), F.sum("paid").cast(MONEY_SUM).alias("paid"))
    return cube.where("n_lines > 0").select(*names, *names.values(), "n_lines", "n_orders", "n_buyers", "revenue", "paid")
