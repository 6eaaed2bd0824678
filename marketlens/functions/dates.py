"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Whole calendar days from the date of ``start`` to the date of ``end``.

    The time of day is ignored, so 23:00 to 01:00 the next day is one day.
    NULL if either side is NULL; negative if ``end`` falls before ``start``.
    """
    return F.datediff(F.to_date(end), F.to_date(start))


def weekend_label(ts: Column | str) -> Column:
    """'weekend' for a Saturday or Sunday, otherwise 'weekday' (NULL too)."""
    return F.when(F.dayofweek(ts).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
