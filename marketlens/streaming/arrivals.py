"""Rows of the shop tables as their files arrive, and the orders that each batch of them changes.

All tables are read as file streams with their fixed schemas from a landing
folder that holds one sub-folder per table, named as in the export.  Each
micro-batch first stores its rows under ``state``, partitioned by batch id
(and order-keyed tables by order bucket), so a replayed batch overwrites its
own rows and stores nothing twice.  A job then recomputes, from everything
stored so far, whatever depends on the orders that the batch changed.  Its
result is therefore the same in whatever order the rows arrive.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.geo import ZIP
from marketlens.schemas import EXPORT_NAMES, PRODUCT_MEASURES, STORED_SCHEMAS
from marketlens.sources.tables import ShopTables
from marketlens.streaming.upsert import BUCKET, ORDER_KEYED, changed_orders, order_bucket, read_parquet

BATCH = "batch_id"


def _arriving(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    """One stream of all arriving files, as the table's name and the file's path.

    No column is read for this. A batch then reads the files of each table by themselves, once.
    """
    parts = []
    for table, schema in STORED_SCHEMAS.items():
        reader = spark.readStream.schema(schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        rows = reader.parquet(os.path.join(landing, EXPORT_NAMES[table]))
        first = rows.where(F.col("_metadata.row_index") == 0)
        parts.append(first.select(F.lit(table).alias("table"), F.col("_metadata.file_path").alias("file")))
    return reduce(DataFrame.unionByName, parts)


def _read_files(spark: SparkSession, landing: str, table: str, files: set[str]) -> DataFrame:
    """The rows of some files of a table, named by their URIs."""
    folder = os.path.join(landing, EXPORT_NAMES[table])
    schema = STORED_SCHEMAS[table]
    # A reader takes patterns, where these characters of a name need a backslash.
    paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(file)) for file in sorted(files)]
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*schema.fieldNames())


def _store(rows: DataFrame, batch_id: int, state: str, table: str, buckets: int) -> None:
    rows = rows.withColumn(BATCH, F.lit(batch_id))
    keys = [BATCH]
    if table in ORDER_KEYED:
        keys = [BUCKET, BATCH]
        rows = rows.withColumn(BUCKET, order_bucket("order_id", buckets)).hint("rebalance", F.col(BUCKET))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys)
     .parquet(os.path.join(state, EXPORT_NAMES[table])))


def stored_tables(spark: SparkSession, state: str, last_batch: int, first_batch: int = 0,
                  buckets: list[int] | None = None) -> ShopTables:
    """The stored rows of the given batches; of order-keyed tables only ``buckets``, if given."""
    frames = {}
    for table, schema in STORED_SCHEMAS.items():
        ddl = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields), f"{BATCH} long",
                         *([f"{BUCKET} int"] if table in ORDER_KEYED else [])])
        rows = read_parquet(spark, os.path.join(state, EXPORT_NAMES[table]), ddl)
        rows = rows.where(F.col(BATCH).between(first_batch, last_batch))
        if buckets is not None and table in ORDER_KEYED:
            rows = rows.where(F.col(BUCKET).isin(buckets))
        frames[table] = rows.select(*schema.fieldNames())
    return ShopTables(spark, state, overrides=frames)


def _refilled_products(every: DataFrame, before: DataFrame) -> DataFrame:
    """Products whose missing measures are filled with another value than ``before``."""
    modes = [F.mode(c, deterministic=True).alias(c) for c in PRODUCT_MEASURES]
    now, then = every.agg(*modes).first(), before.agg(*modes).first()
    return every.where(reduce(lambda a, b: a | b, [F.col(c).isNull() & F.lit(now[c] != then[c])
                                                   for c in PRODUCT_MEASURES]))


def affected_orders(every: ShopTables, new: ShopTables, before: ShopTables, arrived: set[str]) -> DataFrame:
    """Ids of the orders whose wide rows may differ because of the rows in ``new``.

    These are the orders of new order-keyed rows, and those that use a new
    customer, seller or product, a customer or seller whose zip has new
    points, or a product whose filled-in measures changed.  ``arrived`` names
    the tables that have new rows; the others cost nothing.
    """
    orders, items = every.orders, every.items
    found = [new.raw(name) for name in ORDER_KEYED]
    if "customers" in arrived:
        found.append(orders.join(new.customers, "customer_id", "left_semi"))
    if "sellers" in arrived:
        found.append(items.join(new.sellers, "seller_id", "left_semi"))
    if "products" in arrived:
        products = new.products.union(_refilled_products(every.products, before.products))
        found.append(items.join(products, "product_id", "left_semi"))
    if "geolocation" in arrived:
        def near(people: DataFrame, column: str) -> DataFrame:
            return people.join(new.geolocation.select(F.col(ZIP).alias(column)), column, "left_semi")
        found += [orders.join(near(every.customers, "customer_zip_code_prefix"), "customer_id", "left_semi"),
                  items.join(near(every.sellers, "seller_zip_code_prefix"), "seller_id", "left_semi")]
    return changed_orders(found)


def start_on_arrivals(spark: SparkSession, landing: str, checkpoint: str, state: str, buckets: int,
                      update: Callable[[ShopTables, DataFrame, int], None], available_now: bool = True,
                      max_files_per_trigger: int | None = None, processing_time: str = "1 minute") -> StreamingQuery:
    """Start a stream that stores arriving rows and calls ``update(tables, order_ids, batch_id)`` per batch.

    ``tables`` hold all rows stored up to this batch, ``order_ids`` the orders
    that it changed.  ``available_now`` processes what has landed and stops
    (for scheduled runs); otherwise the stream polls every ``processing_time``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrived: dict[str, set[str]] = {}
        for table, file in batch.collect():  # one path per new file
            arrived.setdefault(table, set()).add(file)
        for table, files in arrived.items():
            _store(_read_files(session, landing, table, files), batch_id, state, table, buckets)
        every = stored_tables(session, state, batch_id)
        ids = affected_orders(every, stored_tables(session, state, batch_id, batch_id),
                              stored_tables(session, state, batch_id - 1), set(arrived))
        update(every, ids, batch_id)

    writer = (_arriving(spark, landing, max_files_per_trigger).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
