"""Column expressions shared by the operators.

Every function here returns a native Spark ``Column``: no Python runs per row,
so the expressions stay inside whole-stage code generation.
"""

from marketlens.functions.dates import calendar_days, weekend_label
from marketlens.functions.geo import EARTH_RADIUS, haversine
from marketlens.functions.keys import is_well_formed_id, key_problem
from marketlens.functions.numbers import parse_number, rounded_mean, truncate_to_int
from marketlens.functions.text import CITY_ACCENT_FOLD, CONVENTIONAL_ACCENT_FOLD, fold_accents, pad_zip

__all__ = [
    "CITY_ACCENT_FOLD",
    "CONVENTIONAL_ACCENT_FOLD",
    "EARTH_RADIUS",
    "calendar_days",
    "fold_accents",
    "haversine",
    "is_well_formed_id",
    "key_problem",
    "pad_zip",
    "parse_number",
    "rounded_mean",
    "truncate_to_int",
    "weekend_label",
]
