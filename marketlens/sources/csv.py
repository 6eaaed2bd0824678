"""CSV readers for exports delivered as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Read a CSV file with a header and a fixed schema.

    The schema binds by position; the header line is skipped, not matched.
    Permissive mode: a value that cannot take its type becomes NULL.  Use
    ``multiline=True`` for files whose quoted text holds line breaks (review
    comments); such files are read whole per file, so keep them split.
    """
    reader = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
              .option("enforceSchema", True))
    if multiline:
        reader = reader.option("multiLine", True).option("escape", '"')
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a CSV file with a header, inferring column types (one extra scan)."""
    reader = spark.read.option("header", True).option("inferSchema", True)
    if multiline:
        reader = reader.option("multiLine", True).option("escape", '"')
    return reader.csv(path)
