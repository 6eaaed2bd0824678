"""Keep the wide order table current as files of any shop table arrive.

Each micro-batch stores its rows and finds the orders they change (see
:mod:`marketlens.streaming.arrivals`), then rebuilds the partitions of the
wide table that hold those orders (see :mod:`marketlens.streaming.upsert`).
A line that lands before its order, or an order before its customer, yields
no rows until the other lands; a late review, product or location rebuilds
the orders it belongs to.  Progress lives in the query's checkpoint folder,
so a stopped job resumes where it left off, and a replayed batch writes the
same partitions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens.session import checkpointed
from marketlens.sources.tables import ShopTables
from marketlens.streaming.arrivals import start_on_arrivals, stored_tables
from marketlens.streaming.upsert import (
    DEFAULT_BUCKETS,
    buckets_of,
    read_wide_table,
    rewrite_partitions,
    touched_partitions,
)


def start_incremental_order_fact(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                                 state: str | None = None, buckets: int = DEFAULT_BUCKETS,
                                 **trigger) -> StreamingQuery:
    """Start the stream that keeps ``table_path`` equal to the wide table of ``landing``.

    ``state`` (default: beside the table) holds the row stores; ``trigger``
    takes the scheduling options of ``start_on_arrivals``.
    """
    state = state or table_path.rstrip("/") + "__rows"

    def update(tables: ShopTables, order_ids: DataFrame, batch_id: int) -> None:
        order_ids = checkpointed(order_ids)
        # An order's bucket follows from its id: of the stored rows and of the wide table only these buckets are read.
        within = buckets_of(order_ids, buckets)
        rows = stored_tables(tables.spark, state, batch_id, buckets=within)
        touched = touched_partitions(rows, table_path, order_ids, buckets, within)
        rewrite_partitions(rows, table_path, touched, buckets)

    return start_on_arrivals(spark, landing, checkpoint, state, buckets, update, **trigger)


def run_incremental_order_fact(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                               state: str | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Process everything landed so far, stop, and return the stored table."""
    start_incremental_order_fact(spark, landing, table_path, checkpoint, state, buckets).awaitTermination()
    return read_wide_table(spark, table_path)
