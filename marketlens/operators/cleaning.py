"""Cleaning operators: key checks, de-duplication, parsing, filling and imputing.

All of them are plain DataFrame-to-DataFrame functions.  Statistics that a
fill needs (a mode, a mean) are computed as one-row aggregates and broadcast
back with a cross join against that single row, so nothing passes through the
Python driver and the whole operator stays one lazy plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.keys import is_well_formed_id, key_problem
from marketlens.functions.numbers import parse_number, truncate_to_int
from marketlens.functions.text import fold_accents, pad_zip

SENTINEL_TIMESTAMP = "9999-12-31 00:00:00"

REVIEW_COLUMNS = ("review_id", "review_score", "review_comment_title", "review_comment_message",
                  "review_creation_date", "review_answer_timestamp", "order_id")


def filter_valid_ids(df: DataFrame, column: str = "order_id", length: int = 32) -> DataFrame:
    """Rows whose ``column`` is non-NULL, ``length`` characters long and has no space."""
    return df.where(is_well_formed_id(column, length))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a well-formed order id, exact duplicate rows removed.

    ``reviews`` is the typed table (score already a number), so two rows that
    differ only in how the score was written ('5' and '5.0') are duplicates.
    Different reviews of one order, and one review id on several orders, all
    stay.
    """
    return filter_valid_ids(reviews.select(*REVIEW_COLUMNS)).dropDuplicates()


def review_key_rejects(raw_reviews: DataFrame) -> DataFrame:
    """Raw review rows whose order id fails the key check, with the reason.

    Together with the rows :func:`filter_valid_ids` keeps, they partition the
    input: every row is either kept or rejected, repeats included.
    """
    return (raw_reviews
            .withColumn("reason", key_problem("order_id"))
            .where(F.col("reason").isNotNull())
            .select("review_id", "order_id", F.col("review_score").cast("string").alias("review_score"),
                    "review_comment_title", "review_comment_message", "review_creation_date",
                    "review_answer_timestamp", "reason"))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows where none of ``keys`` is NULL."""
    return df.dropna(how="any", subset=list(keys))


def dedupe_by_key(df: DataFrame, key: str, order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``, the first by ``order_by`` ascending with NULLs first.

    ``order_by`` defaults to the other columns in table order, so the survivor
    is always one whole input row and the choice does not depend on how the
    data is partitioned.  The minimum is taken as a struct inside a grouped
    aggregate, which is combined map-side before the shuffle; a hot key costs
    one partial row per task, not a sort of all its rows.
    """
    others = [c for c in df.columns if c != key]
    order_by = list(order_by) if order_by is not None else others
    rest = [c for c in others if c not in order_by]
    best = F.min(F.struct(*[F.col(c) for c in order_by + rest])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in others])


def dedupe_with_counts(df: DataFrame, key: str, order_by: Sequence[str] | None = None) -> DataFrame:
    """:func:`dedupe_by_key` plus ``rows_before`` and ``rows_after`` on every row."""
    survivors = dedupe_by_key(df, key, order_by)
    before = df.agg(F.count(F.lit(1)).alias("rows_before"))
    after = survivors.agg(F.count(F.lit(1)).alias("rows_after"))
    return survivors.crossJoin(F.broadcast(before)).crossJoin(F.broadcast(after))


def parse_review_scores(raw_reviews: DataFrame) -> DataFrame:
    """Raw reviews with an integer ``review_score_int``; rows without a number dropped.

    The score text is trimmed, read as a number and truncated toward zero
    ('4.5' gives 4).  There is no range check.
    """
    score = truncate_to_int(parse_number(F.col("review_score").cast("string")))
    return raw_reviews.withColumn("review_score_int", score).where(F.col("review_score_int").isNotNull())


def fill_sentinel_dates(orders: DataFrame,
                        columns: Sequence[str] = ("order_delivered_carrier_date",
                                                  "order_delivered_customer_date")) -> DataFrame:
    """NULL delivery times replaced by 9999-12-31 00:00:00; other values unchanged.

    Idempotent.  The sentinel keeps the column's timestamp type, but any
    duration computed from it is meaningless: use the unfilled table for
    delivery times.
    """
    sentinel = F.lit(SENTINEL_TIMESTAMP).cast(T.TimestampNTZType())
    return orders.withColumns({c: F.coalesce(F.col(c), sentinel.cast(orders.schema[c].dataType))
                               for c in columns})


def _fill_from_row(df: DataFrame, stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill NULLs in ``columns`` from the one-row ``stats`` (columns ``_fill_<c>``)."""
    filled = df.crossJoin(F.broadcast(stats))
    return filled.select(*[
        F.coalesce(F.col(c), F.col(f"_fill_{c}").cast(df.schema[c].dataType)).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ])


def impute_mode(df: DataFrame, columns: Sequence[str], high_cardinality: bool = False) -> DataFrame:
    """NULLs in each of ``columns`` replaced by that column's most frequent value.

    Ties take the smallest value; a column with no value stays NULL.  The
    default uses Spark's ``mode`` aggregate, which keeps a count per distinct
    value in each task and merges them; set ``high_cardinality=True`` for
    columns with very many distinct values, which counts them with a grouped
    aggregate spread over all tasks instead.
    """
    columns = list(columns)
    if not high_cardinality:
        stats = df.agg(*[F.mode(c, deterministic=True).alias(f"_fill_{c}") for c in columns])
        return _fill_from_row(df, stats, columns)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("p")).select("p.name", "p.value").where(F.col("value").isNotNull())
    counts = pairs.groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("name").agg(F.min(F.struct(F.negative("n").alias("neg_n"), F.col("value"))).alias("b"))
    stats = best.agg(*[F.max(F.when(F.col("name") == c, F.col("b.value"))).alias(f"_fill_{c}") for c in columns])
    return _fill_from_row(df, stats, columns)


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULLs in each of ``columns`` replaced by the mean of its values.

    For integer columns the mean is truncated toward zero (200.67 gives 200).
    A column with no value stays NULL.
    """
    columns = list(columns)
    stats = df.agg(*[F.avg(c).alias(f"_fill_{c}") for c in columns])
    return _fill_from_row(df, stats, columns)


def fold_city_accents(tables: Mapping[str, DataFrame], city_columns: Mapping[str, str],
                      mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Every city of every table next to its folded spelling.

    ``tables`` maps a table name to its frame, ``city_columns`` the same name
    to its city column.  One row per input row, repeats kept.
    """
    parts = [
        df.select(F.lit(name).alias("source_table"), F.col(city_columns[name]).alias("city"),
                  fold_accents(city_columns[name], dict(mapping) if mapping else None).alias("city_folded"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pad_customer_zips(customers: DataFrame, column: str = "customer_zip_code_prefix") -> DataFrame:
    """Customer zip prefixes shorter than five characters left-padded with zeros."""
    return customers.withColumn(column, pad_zip(column))


def project_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                    sort_names: bool = False, last: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` (or all), remove ``drop``, optionally sort names, ``last`` at the end.

    Removing a column that does not exist is an error, to catch misspellings.
    """
    missing = [c for c in drop if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown columns {missing}")
    cols = list(keep) if keep is not None else [c for c in df.columns if c not in drop]
    tail = [c for c in last if c in cols]
    cols = [c for c in cols if c not in tail]
    if sort_names:
        cols = sorted(cols)
    return df.select(*cols, *tail)
