"""Joins that assemble order lines and order details.

Every join is a single-key equi-join and the physical strategy is left to
Spark: the seller and product dimensions are broadcast while their measured
size is under the threshold (adaptive execution re-checks it at run time),
and order-grained joins shuffle on ``order_id``.  The joins are ordered so
that the largest side is shuffled on ``order_id`` once and every later
order-keyed join (reviews, payments) reuses that partitioning; the joins
that multiply rows come last, so multiplied rows are not shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_lines(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame,
                products: DataFrame) -> DataFrame:
    """One row per order line whose order, customer, seller and product exist.

    Inner joins: orders to customers on ``customer_id``, to lines on
    ``order_id``, to sellers on ``seller_id``, to products on ``product_id``.
    A customer id that repeats in customers multiplies its lines.  Columns are
    all those of the five tables, each join key once, sorted by name.
    """
    # Line-keyed lookups first, then one join on order_id: the result is
    # partitioned by order_id, which the review and payment joins reuse.
    lines = items.join(sellers, "seller_id").join(products, "product_id")
    joined = orders.join(customers, "customer_id").join(lines, "order_id")
    return joined.select(*sorted(joined.columns))


def attach_reviews_payments(lines: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join reviews and then payments on ``order_id``.

    One row per combination of a line's reviews and payments: revenue summed
    over the result repeats once per review and payment.  Lines with neither
    keep one row with NULLs.
    """
    return lines.join(reviews, "order_id", "left").join(payments, "order_id", "left")


ORDER_DETAIL_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    "payment_sequential", "payment_type", "payment_installments", "payment_value",
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
)


def order_detail(orders: DataFrame, payments: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Every order with its payments, customer and lines, by left joins.

    One row per combination of an order's payments and lines, so a payment
    repeats once per line.  Orders with neither keep one row with NULLs;
    orders with NULL keys stay.
    """
    # Customers first, so both order_id joins share one partitioning.
    joined = (orders.join(customers, "customer_id", "left")
              .join(payments, "order_id", "left")
              .join(items, "order_id", "left"))
    return joined.select(*ORDER_DETAIL_COLUMNS)


def product_details(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line's customer, price, freight and product category.

    Inner joins of orders to lines and lines to products; lines of unknown
    orders or products are absent.
    """
    return (items.select("order_id", "product_id", "price", "freight_value")
            .join(orders.select("order_id", "customer_id"), "order_id")
            .join(products.select("product_id", "product_category_name"), "product_id")
            .select("customer_id", "price", "freight_value", "product_category_name"))


def join_coverage(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame,
                  sellers: DataFrame) -> DataFrame:
    """How many rows of orders and lines find no partner, per check.

    Anti joins: orders without a customer (NULL or unknown id), orders
    without lines, lines without an order, product or seller.  Rows are
    counted as stored, repeats included.
    """
    checks = [
        ("orders_without_customer", orders.select("customer_id"), customers.select("customer_id"), "customer_id"),
        ("orders_without_lines", orders.select("order_id"), items.select("order_id"), "order_id"),
        ("lines_without_order", items.select("order_id"), orders.select("order_id"), "order_id"),
        ("lines_without_product", items.select("product_id"), products.select("product_id"), "product_id"),
        ("lines_without_seller", items.select("seller_id"), sellers.select("seller_id"), "seller_id"),
    ]
    parts = [left.join(right, key, "left_anti").agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(name).alias("check_name"), "n") for name, left, right, key in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
