"""Great-circle distance as a native expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for distances, per unit.
EARTH_RADIUS = {"km": 6371.0, "mi": 3958.8}


def haversine(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str,
              unit: str = "km") -> Column:
    """Haversine distance between two points given in degrees.

    NULL if any coordinate is NULL.  The intermediate term is clamped to
    [0, 1] so that rounding cannot turn antipodal points into NaN.
    """
    if unit not in EARTH_RADIUS:
        raise ValueError(f"unit must be one of {sorted(EARTH_RADIUS)}, not {unit!r}")
    lat1, lon1, lat2, lon2 = (F.col(c) if isinstance(c, str) else c for c in (lat1, lon1, lat2, lon2))
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    d_phi = phi2 - phi1
    d_lambda = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(d_phi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(d_lambda / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    return F.lit(EARTH_RADIUS[unit]) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))
