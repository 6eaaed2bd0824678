"""Checks of raw rows against the fixed schemas.

Both checks look at each raw value next to its typed value in one pass over
the table, with no shuffle: a value "failed typing" when it was present in
the raw table and is NULL once bound to its declared type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.tables import typed_columns


def typing_report(raw: DataFrame, schema: T.StructType, table_name: str) -> DataFrame:
    """One row: ``table_name``, rows read (repeats included), values nulled by typing."""
    pairs = typed_columns(raw, schema)
    nulled = sum((F.when(stored.isNotNull() & typed.isNull(), 1).otherwise(0) for stored, typed in pairs),
                 F.lit(0))
    return raw.agg(F.count(F.lit(1)).alias("rows_read"),
                   F.coalesce(F.sum(nulled), F.lit(0)).cast("long").alias("values_nulled")
                   ).select(F.lit(table_name).alias("table_name"), "rows_read", "values_nulled")


def validation_failures(raw: DataFrame, schema: T.StructType, table_name: str) -> DataFrame:
    """One row per raw row and broken rule: ``table_name, rule, column_name, row_key``.

    Rules: ``null_required`` for a NULL in a field the schema declares
    non-nullable, ``bad_value`` for a present value that cannot take its
    type.  ``row_key`` is the row's first column as text.
    """
    pairs = typed_columns(raw, schema)
    checks = []
    for field, (stored, typed) in zip(schema.fields, pairs):
        if not field.nullable:
            checks.append(F.when(stored.isNull(), F.struct(F.lit("null_required").alias("rule"),
                                                           F.lit(field.name).alias("column_name"))))
        checks.append(F.when(stored.isNotNull() & typed.isNull(),
                             F.struct(F.lit("bad_value").alias("rule"), F.lit(field.name).alias("column_name"))))
    failures = F.filter(F.array(*checks), lambda c: c.isNotNull())
    first = pairs[0][0].cast("string")
    return (raw.select(first.alias("row_key"), F.explode(failures).alias("f"))
            .select(F.lit(table_name).alias("table_name"), "f.rule", "f.column_name", "row_key"))
