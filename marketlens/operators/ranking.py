"""Rankings within sellers.

A seller can hold a large share of all rows, so no ranking here sorts a
seller's rows in one task.  Rows are first reduced to their distinct ranking
values with a grouped count (combined map-side), the window then runs over
those distinct values only, and the ranks are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.reports import price_total, row_count


def _price_ranks(fact: DataFrame, group: str, value: str) -> DataFrame:
    counts = fact.groupBy(group, value).agg(row_count(fact).alias("_n"))
    w = (Window.partitionBy(group).orderBy(F.desc_nulls_last(value))
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(F.col(group).alias("_g"), F.col(value).alias("_v"),
                          (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    repeats = F.col("n_rows") if "n_rows" in fact.columns else F.lit(1)
    rows = fact.select(group, "product_id", "order_id", value, repeats.alias("_repeats"))
    return rows.join(ranks, F.col(group).eqNullSafe(F.col("_g")) & F.col(value).eqNullSafe(F.col("_v")))


def line_price_rank(fact: DataFrame, group: str = "seller_id", value: str = "price") -> DataFrame:
    """Every row with ``rank`` = 1 + rows of the same seller with a strictly higher price.

    Ties share a rank and leave a gap after them, as ``rank()`` does.  The
    rank of each distinct (seller, price) comes from a running sum of counts
    over that seller's distinct prices; rows get it back through a join on
    (seller, price), which adaptive execution splits if one pair is hot.
    Lines that stand for several rows (``n_rows``) are repeated last.
    """
    ranked = _price_ranks(fact, group, value).select(group, "product_id", "order_id", value, "rank", "_repeats")
    if "n_rows" in fact.columns:
        ranked = ranked.withColumn("_repeats", F.explode(F.sequence(F.lit(1).cast("long"), "_repeats")))
    return ranked.drop("_repeats")


def seller_price_ranking(fact: DataFrame) -> DataFrame:
    """Distinct (seller, product, price, rank) after ranking every row, by seller and rank."""
    return (_price_ranks(fact, "seller_id", "price").select("seller_id", "product_id", "price", "rank").distinct()
            .orderBy("seller_id", "rank", "product_id"))


def seller_product_ranking(fact: DataFrame) -> DataFrame:
    """Revenue per seller and product, densely ranked by revenue within the seller.

    The window runs over each seller's distinct revenues; products get their rank back by a join.
    """
    revenue = fact.groupBy("seller_id", "product_id").agg(price_total(fact).alias("total_revenue_product"))
    w = Window.partitionBy("_g").orderBy(F.desc_nulls_last("_v"))
    ranks = (revenue.select(F.col("seller_id").alias("_g"), F.col("total_revenue_product").alias("_v")).distinct()
             .withColumn("rank", F.dense_rank().over(w).cast("int")))
    same = F.col("seller_id").eqNullSafe(F.col("_g")) & F.col("total_revenue_product").eqNullSafe(F.col("_v"))
    return revenue.join(ranks, same).drop("_g", "_v").orderBy("seller_id", "rank", "product_id")
