"""Great-circle distance and a spatial grid for joining points to nearby places.

Points are mapped to unit vectors on the sphere and bucketed per axis into
cells whose edge is the chord of the search radius.  Two points within the
radius differ by at most one cell on every axis, so a place copied into its 27
neighbouring cells meets every point in range through an equi-join, near the
poles and across the antimeridian alike.
"""

import math

from pyspark.sql import Column, functions as F

# Mean earth radius in kilometres used for every distance.
EARTH_RADIUS_KM = 6371.0088
# Slack added to the radius when sizing cells, far above floating point error.
_CELL_SLACK_KM = 1e-3


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def cell_size(max_km: float) -> float:
    """Cell edge in unit-sphere units for search radius `max_km`."""
    if max_km < 0:
        raise ValueError("max_km must not be negative")
    angle = min((max_km + _CELL_SLACK_KM) / EARTH_RADIUS_KM, math.pi)
    return 2 * math.sin(angle / 2)


def finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def cell_columns(lat: Column, lon: Column, size: float) -> list[Column]:
    """Three INT cell indexes of a point, NULL when a coordinate is NaN or infinite."""
    phi, lam = F.radians(lat), F.radians(lon)
    axes = [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]
    ok = finite(lat) & finite(lon)
    return [F.when(ok, F.floor(a / F.lit(size)).cast("int")) for a in axes]
