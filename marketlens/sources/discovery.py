"""Schema discovery over a set of stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DISCOVERED_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("inferred_type", T.StringType()),
])


def discover_schemas(spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet") -> DataFrame:
    """One row per table and column with the type Spark reads it as.

    ``paths`` maps a table name to its location.  Parquet types come from the
    file footers, so no rows are read; for ``fmt='csv'`` Spark infers the
    types with one scan of each file.  The result has one row per column, so
    it is built from the collected schemas, which are metadata only.
    """
    rows = []
    for table, path in paths.items():
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", True).option("inferSchema", True)
        schema = reader.load(path).schema
        for position, field in enumerate(schema.fields, start=1):
            rows.append((table, position, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, DISCOVERED_SCHEMA)
