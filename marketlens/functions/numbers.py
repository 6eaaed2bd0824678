"""Number parsing and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_number(text: Column | str) -> Column:
    """Text read as a double after trimming surrounding white space.

    '5.0' gives 5 and ' 4 ' gives 4; empty text, 'n/a', words and dates give
    NULL instead of failing the job, and so do 'nan', 'inf' and '5d', which a
    plain cast would take for numbers.
    """
    text = F.col(text) if isinstance(text, str) else text
    plain = F.regexp_extract(text, r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$", 1)
    return plain.try_cast(T.DoubleType())


def truncate_to_int(value: Column) -> Column:
    """Truncate toward zero to an int; NULL when out of range."""
    return value.try_cast(T.IntegerType())


def rounded_mean(total: Column, count: Column, scale: int, precision: int = 20) -> Column:
    """``total / count`` rounded half up to ``scale`` decimals, as a decimal.

    ``total`` should be an exact decimal sum.  Dividing exact sums keeps twelve
    digits, so rounding the quotient matches rounding the true mean; an
    average computed at six digits can be rounded twice near a tie.
    """
    quotient = F.try_divide(total, count.cast(T.DecimalType(20, 0)))
    return F.round(quotient, scale).cast(T.DecimalType(precision, scale))
