"""Replace the rows of changed orders in a stored wide order table.

The table is Parquet partitioned by purchase month and by ``order_bucket``, a
hash of ``order_id``, so a batch of recent orders leaves older months as they
are.  A merge never copies rows out of the wide table: it rebuilds every
partition that holds a changed order from the shop tables and overwrites just
those partitions.  A partition that the shop tables call for but the table
lacks is built too.  That makes the first merge build the whole table, and it
makes a merge that stopped half way complete when it is repeated: a partition
lost between deletion and renaming is missing, and so comes back.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.plans import facts
from marketlens.schemas import STORED_SCHEMAS
from marketlens.sources.tables import ShopTables

MONTH, BUCKET, MERGE = "purchase_month", "order_bucket", "merge_id"
PARTITION = f"{MONTH} int, {BUCKET} int"
DEFAULT_BUCKETS = 64
ORDER_KEYED = ("orders", "items", "reviews", "payments")


def order_bucket(order_id: Column | str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """The bucket of an order id: a 64-bit hash modulo ``buckets``."""
    order_id = F.col(order_id) if isinstance(order_id, str) else order_id
    return F.pmod(F.xxhash64(order_id), F.lit(buckets)).cast("int")


def purchase_month() -> Column:
    """Year and month of purchase as one number (201711), 0 without a purchase time."""
    ts = F.col("order_purchase_timestamp")
    return F.coalesce(F.year(ts) * 100 + F.month(ts), F.lit(0))


def placed(rows: DataFrame, buckets: int) -> DataFrame:
    """``rows`` with the partition that each belongs to."""
    return rows.withColumns({MONTH: purchase_month(), BUCKET: order_bucket("order_id", buckets)})


def changed_orders(frames: Iterable[DataFrame]) -> DataFrame:
    """Distinct non-NULL order ids of the new rows of any order-keyed table."""
    ids = None
    for df in frames:
        part = df.select(F.col("order_id").cast("string").alias("order_id"))
        ids = part if ids is None else ids.unionByName(part)
    return ids.where(F.col("order_id").isNotNull()).distinct()


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """The dataset at ``path`` with ``schema``; no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """The wide table with its partition and merge columns."""
    nothing = {name: spark.createDataFrame([], schema) for name, schema in STORED_SCHEMAS.items()}
    schema = facts.order_fact(ShopTables(spark, "", overrides=nothing)).schema
    return read_parquet(spark, path, schema.add(MERGE, T.StringType()).add(MONTH, T.IntegerType())
                        .add(BUCKET, T.IntegerType()))


def read_wide_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored wide table without its partition and merge columns."""
    return _stored(spark, path).drop(MERGE, MONTH, BUCKET)


def buckets_of(order_ids: DataFrame, buckets: int) -> list[int]:
    """The buckets that ``order_ids`` belong to: at most ``buckets`` numbers."""
    return sorted(row[0] for row in order_ids.select(order_bucket("order_id", buckets)).distinct().collect())


def touched_partitions(tables: ShopTables, table_path: str, order_ids: DataFrame, buckets: int,
                       within: list[int] | None = None) -> list[Row]:
    """Partitions that hold, or are to hold, one of ``order_ids``, and those missing from the table.

    At most one small row per month and bucket.  ``within`` names the buckets of ``order_ids`` where
    ``tables`` hold only these and rows are only ever added to them; no other part of the wide table is
    read then, or missed.  An order in the wide table is still among ``tables`` in that case, under the
    same month, so its rows there need no search.
    """
    stored = _stored(tables.spark, table_path)
    if within is not None:
        stored = stored.where(F.col(BUCKET).isin(within))
    orders = placed(tables.typed("orders").where(F.col("order_id").isNotNull()), buckets)
    there = stored.select(MONTH, BUCKET).distinct()
    touched = (orders.join(order_ids, "order_id", "left_semi").select(MONTH, BUCKET)
               .union(orders.select(MONTH, BUCKET).distinct().join(there, [MONTH, BUCKET], "left_anti")))
    if within is None:
        touched = touched.union(stored.join(order_ids, "order_id", "left_semi").select(MONTH, BUCKET))
    return touched.distinct().collect()


def only_orders(tables: ShopTables, orders: DataFrame) -> ShopTables:
    """``tables`` cut down to ``orders`` and to the lines, reviews and payments of these."""
    ids = orders.select("order_id").distinct()
    return tables.with_tables(
        orders=orders.select(*tables.typed("orders").columns),
        **{name: tables.typed(name).join(ids, "order_id", "left_semi").select(*tables.typed(name).columns)
           for name in ORDER_KEYED if name != "orders"})


def rewrite_partitions(tables: ShopTables, table_path: str, touched: list[Row], buckets: int) -> None:
    """Build the ``touched`` partitions from ``tables`` and put them in the place of the stored ones."""
    if not touched:
        return
    spark, merge = tables.spark, uuid.uuid4().hex
    parts = F.broadcast(spark.createDataFrame(touched, PARTITION))
    orders = placed(tables.typed("orders"), buckets).join(parts, [MONTH, BUCKET], "left_semi")
    rows = placed(facts.order_fact(only_orders(tables, orders)), buckets).withColumn(MERGE, F.lit(merge))
    # Few files for each partition, and large partitions split over several tasks.
    (rows.hint("rebalance", F.col(MONTH), F.col(BUCKET)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "gzip")
     .partitionBy(MONTH, BUCKET).parquet(table_path))
    # A partition that got no rows was not overwritten: its orders have lost all of theirs.
    stored = _stored(spark, table_path)
    near = F.col(MONTH).isin({part[MONTH] for part in touched}) & F.col(BUCKET).isin({part[BUCKET] for part in touched})
    emptied = (stored.where(near & (F.col(MERGE) != merge)).join(parts, [MONTH, BUCKET], "left_semi")
               .select(MONTH, BUCKET).distinct().collect())
    for part in emptied:
        (stored.drop(MONTH, BUCKET).limit(0).write.mode("overwrite")
         .parquet(os.path.join(table_path, f"{MONTH}={part[MONTH]}", f"{BUCKET}={part[BUCKET]}")))


def upsert_order_fact(tables: ShopTables, table_path: str, new_frames: Iterable[DataFrame],
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge new, changed or removed order, line, review or payment rows into the wide table.

    ``tables`` are the full tables after the change; ``new_frames`` hold the
    rows that differ and only tell which orders changed.  A table that does
    not exist yet is built whole.  Returns the stored table as read back.
    """
    touched = touched_partitions(tables, table_path, changed_orders(new_frames), buckets)
    rewrite_partitions(tables, table_path, touched, buckets)
    return read_wide_table(tables.spark, table_path)
