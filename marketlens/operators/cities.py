"""One common name for every spelling of a city.

Spellings are counted first, so everything after works on distinct texts.  Two cities count as one if their
plain forms are equal, or if they stand beside the same zip and differ by one character.  Such pairs meet by a
shared key, the text with one character left out, and never by comparing all cities of a zip.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import checkpointed


@F.pandas_udf(T.StringType())
def plain_city(cities: pd.Series) -> pd.Series:
    """City names in lower case, without '£' and combining marks, with single spaces.

    Spark has no expression for Unicode decomposition; this runs once per distinct text.
    """
    def plain(city: str | None) -> str | None:
        if city is None:
            return None
        parts = unicodedata.normalize("NFD", city.lower().replace("£", ""))
        return re.sub(r"\s+", " ", "".join(c for c in parts if not unicodedata.category(c).startswith("M"))).strip()
    return cities.map(plain)


def one_character_apart(places: DataFrame) -> DataFrame:
    """Links ``plain``, ``other`` within a ``state`` that join all texts one character apart beside the same ``zip``.

    Texts that differ in one replaced character form a group in which each is one character from every other; linking
    all to the smallest joins them.  A text with one character too many is linked to the text without it.
    """
    places = places.select("state", "zip", "plain").where(F.col("zip").isNotNull()).distinct()
    at = places.where(F.length("plain") > 0).select("*", F.explode(F.sequence(F.lit(1), F.length("plain"))).alias("_at"))
    before, after = F.expr("substring(plain, 1, _at - 1)"), F.expr("substring(plain, _at + 1)")
    replaced = at.withColumn("other", F.min("plain").over(
        Window.partitionBy("state", "zip", "_at", before, after))).where("other <> plain")
    shorter = (at.withColumn("other", F.concat(before, after))
               .join(places.withColumnRenamed("plain", "other"), ["state", "zip", "other"], "left_semi"))
    columns = ["state", "plain", "other"]
    return replaced.select(columns).unionByName(shorter.select(columns)).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """Each linked ``state``, ``plain`` with ``first``, the smallest text that links lead to.

    Every round takes the smallest text known to a neighbour, then what that text itself knows, so chains
    shorten quickly.  All that leaves the executors is the number of texts that changed.
    """
    both = checkpointed(links.unionByName(links.select("state", F.col("other").alias("plain"), F.col("plain").alias("other"))).distinct())
    known = both.groupBy("state", "plain").agg(F.least("plain", F.min("other")).alias("first"))
    while True:
        known = checkpointed(known)
        near = (both.join(known.select("state", F.col("plain").alias("other"), "first"), ["state", "other"])
                .groupBy("state", "plain").agg(F.min("first").alias("near")))
        far = known.select("state", F.col("plain").alias("near"), F.col("first").alias("far"))
        found = checkpointed(known.join(near, ["state", "plain"]).withColumn("near", F.least("first", "near"))
                             .join(far, ["state", "near"])
                             .select("state", "plain", F.least("near", "far").alias("next"), "first"))
        if found.where(F.col("next") != F.col("first")).isEmpty():
            return known
        known = found.select("state", "plain", F.col("next").alias("first"))


def unified_cities(tables: Sequence[DataFrame]) -> DataFrame:
    """Every spelling (``state``, ``city``) in ``tables`` with its rows and the most frequent plain form of its city.

    Each table has ``state``, ``city`` and ``zip``.  States are trimmed and in upper case; rows without a state
    or city are left out.  Of equally frequent forms the smallest text is taken.
    """
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    counted = checkpointed(
        rows.withColumn("state", F.upper(F.regexp_replace("state", r"(?U)^\s+|\s+$", "")))
        .where(F.col("state").isNotNull() & F.col("city").isNotNull())
        .groupBy("state", "city", "zip").agg(F.count(F.lit(1)).alias("n")))
    names = checkpointed(counted.groupBy("state", "city").agg(F.sum("n").alias("n_rows")).withColumn("plain", plain_city("city")))
    groups = linked_groups(one_character_apart(counted.join(names, ["state", "city"])))
    named = names.join(groups, ["state", "plain"], "left").withColumn("first", F.coalesce("first", "plain"))
    usual = (named.groupBy("state", "first", "plain").agg(F.sum("n_rows").alias("n"))
             .groupBy("state", "first").agg(F.min(F.struct(-F.col("n"), F.col("plain").alias("name"))).alias("best")))
    return named.join(usual, ["state", "first"]).select("state", "city", "n_rows", F.col("best.name").alias("unified_city"))
