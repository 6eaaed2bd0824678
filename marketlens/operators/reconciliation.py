"""Matching what orders were charged with what was paid for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_SUM = T.DecimalType(28, 2)


def reconcile_payments(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order id found in any of the tables: charged, paid, their difference and the outcome.

    The three tables are stacked and grouped once by order id, which keeps the ids of every side
    and needs one shuffle that combines map-side.  Payment rows equal in all columns are one
    payment sent again.  Rows without an order id can't be matched and are left out.  ``outcome``
    is the first that applies: unknown_order, no_lines, unpaid, balanced, overpaid, underpaid.
    """
    none = F.lit(None)
    known = orders.select("order_id", "order_status", F.lit(True).alias("_known"), none.cast(MONEY_SUM).alias("_charged"),
                          none.cast(MONEY_SUM).alias("_paid"))
    charged = items.select("order_id", none.cast("string").alias("order_status"), F.lit(False).alias("_known"),
                           (F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))).cast(MONEY_SUM).alias("_charged"),
                           none.cast(MONEY_SUM).alias("_paid"))
    paid = payments.distinct().select("order_id", none.cast("string").alias("order_status"), F.lit(False).alias("_known"),
                                      none.cast(MONEY_SUM).alias("_charged"),
                                      F.coalesce("payment_value", F.lit(0)).cast(MONEY_SUM).alias("_paid"))
    sums = (known.unionByName(charged).unionByName(paid).where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.max("order_status").alias("order_status"), F.max("_known").alias("_known"),
                 F.sum("_charged").cast(MONEY_SUM).alias("_charged"), F.sum("_paid").cast(MONEY_SUM).alias("_paid")))
    zero = F.lit(0).cast(MONEY_SUM)
    difference = (F.coalesce("_paid", zero) - F.coalesce("_charged", zero)).cast(MONEY_SUM)
    outcome = (F.when(~F.col("_known"), "unknown_order").when(F.col("_charged").isNull(), "no_lines")
               .when(F.col("_paid").isNull(), "unpaid").when(difference == 0, "balanced")
               .when(difference > 0, "overpaid").otherwise("underpaid"))
    return sums.select("order_id", "order_status", F.coalesce("_charged", zero).alias("charged"),
                       F.coalesce("_paid", zero).alias("paid"), difference.alias("difference"), outcome.alias("outcome"))
