"""Key checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_LENGTH = 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_well_formed_id(c: Column | str, length: int = ID_LENGTH) -> Column:
    """True for a non-NULL id of exactly ``length`` characters with no space.

    Hex digits are not checked.  Never NULL, so it is safe in ``where``.
    """
    c = _col(c)
    return F.coalesce(c.isNotNull() & (F.length(c) == length) & ~c.contains(" "), F.lit(False))


def key_problem(c: Column | str, length: int = ID_LENGTH) -> Column:
    """Why an id fails :func:`is_well_formed_id`, or NULL when it passes."""
    c = _col(c)
    return (F.when(c.isNull(), F.lit("null_order_id"))
            .when(F.length(c) != length, F.lit("bad_length"))
            .when(c.contains(" "), F.lit("contains_space")))
