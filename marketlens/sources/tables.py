"""The raw table bundle and binding tables to their fixed schemas."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.numbers import parse_number
from marketlens.schemas import EXPORT_NAMES, SCHEMAS

TABLES = tuple(SCHEMAS)


def _typed_value(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """``c`` converted to ``target``; a value that cannot take the type is NULL."""
    if source == target:
        return c
    if isinstance(source, T.StringType) and isinstance(target, T.NumericType):
        if isinstance(target, T.DoubleType):
            return parse_number(c)
        return F.trim(c).try_cast(target)
    return c.try_cast(target)


def typed_columns(df: DataFrame, schema: T.StructType) -> list[tuple[Column, Column]]:
    """Per field of ``schema``: (stored column at that position, typed value).

    The typed value carries the field's name.
    """
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"table has {len(df.columns)} columns, schema needs {len(schema.fields)}")
    stored = df.schema.fields
    return [(df[stored[i].name],
             _typed_value(df[stored[i].name], stored[i].dataType, field.dataType).alias(field.name))
            for i, field in enumerate(schema.fields)]


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to ``schema`` by column position.

    The n-th stored column takes the n-th field's name and type, whatever it
    was called.  A value that cannot take its type becomes NULL and the row is
    kept.  Extra stored columns are dropped; missing ones are an error.
    """
    return df.select([typed for _, typed in typed_columns(df, schema)])


class ShopTables:
    """The nine raw tables of one export, read lazily from a folder.

    Each table is one dataset named as in the shop platform's export
    (``shop_orders.parquet``, ``order_items.parquet``, ...); ``names``
    overrides that mapping and ``suffix`` the ending (``""`` for a folder per
    table, as a landing area has).
    Attribute access (``tables.orders``) returns the raw table as stored;
    :meth:`typed` returns it bound to its fixed schema.  Nothing is read until
    Spark runs a job, and only the columns a query uses are scanned.
    """

    def __init__(self, spark: SparkSession, folder: str, names: Mapping[str, str] | None = None,
                 fmt: str = "parquet", suffix: str = ".parquet",
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.names = {**EXPORT_NAMES, **(names or {})}
        self.fmt = fmt
        self.suffix = suffix
        self._raw: dict[str, DataFrame] = dict(overrides or {})
        self._typed: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return os.path.join(self.folder, self.names[table] + self.suffix)

    def raw(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise KeyError(f"unknown table {table!r}; expected one of {TABLES}")
        if table not in self._raw:
            self._raw[table] = self.spark.read.format(self.fmt).load(self.path(table))
        return self._raw[table]

    def typed(self, table: str) -> DataFrame:
        if table not in self._typed:
            self._typed[table] = bind_schema(self.raw(table), SCHEMAS[table])
        return self._typed[table]

    def with_tables(self, **frames: DataFrame) -> "ShopTables":
        """A bundle where the given raw tables are replaced by ``frames``."""
        merged = {**self._raw, **frames}
        return ShopTables(self.spark, self.folder, self.names, self.fmt, self.suffix, merged)

    def __getattr__(self, table: str) -> DataFrame:
        if table in SCHEMAS:
            return self.raw(table)
        raise AttributeError(table)


def load_tables(spark: SparkSession, folder: str, names: Mapping[str, str] | None = None) -> ShopTables:
    """The export in ``folder`` as a lazy :class:`ShopTables` bundle."""
    return ShopTables(spark, folder, names)
