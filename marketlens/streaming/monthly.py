"""Sales figures per year and month, kept current while the shop tables' files arrive.

Each micro-batch recomputes the figures of the months whose orders it
changed, from all rows stored so far, with the plan and aggregate of the
batch report.  A late line, order, review or payment so corrects its purchase
month however late it comes, and other months are left as they are.  A
replayed batch writes the same figures again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.reports import monthly_sales
from marketlens.plans.facts import reporting_lines
from marketlens.sources.tables import ShopTables
from marketlens.streaming.arrivals import start_on_arrivals
from marketlens.streaming.upsert import DEFAULT_BUCKETS, MONTH, only_orders, purchase_month, read_parquet

FIGURES = ("year int, month int, total_orders long, total_revenue double, average_revenue_per_order double, "
           "variability_price_order double, min_price_order double, max_price_order double")


def start_stream_monthly_sales(spark: SparkSession, landing: str, output: str, checkpoint: str,
                               state: str | None = None, buckets: int = DEFAULT_BUCKETS, **trigger) -> StreamingQuery:
    """Start the stream that keeps the figures in ``output``, one partition per month.

    ``state`` (default: beside the output) holds the row stores; ``trigger``
    takes the scheduling options of ``start_on_arrivals``.
    """
    def update(tables: ShopTables, order_ids: DataFrame, batch_id: int) -> None:
        orders = tables.typed("orders").withColumn(MONTH, purchase_month())
        months = [row[0] for row in orders.join(order_ids, "order_id", "left_semi").select(MONTH).distinct().collect()]
        changed = only_orders(tables, orders.where(F.col(MONTH).isin(months)))
        figures = monthly_sales(reporting_lines(changed), by_year=True)
        (figures.withColumn(MONTH, F.coalesce(F.col("year") * 100 + F.col("month"), F.lit(0)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(output))

    state = state or output.rstrip("/") + "__rows"
    return start_on_arrivals(spark, landing, checkpoint, state, buckets, update, **trigger)


def run_stream_monthly_sales(spark: SparkSession, landing: str, output: str, checkpoint: str,
                             state: str | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Process the files landed so far, stop, and return the stored figures."""
    start_stream_monthly_sales(spark, landing, output, checkpoint, state, buckets).awaitTermination()
    return read_parquet(spark, output, f"{FIGURES}, {MONTH} int").drop(MONTH).orderBy("year", "month")
