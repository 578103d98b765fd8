"""Coordinate checks and great-circle distance as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres (IUGG), used for all distances.
EARTH_RADIUS_KM = 6371.0088


def valid_coordinates(lat: str | Column = "latitude", lon: str | Column = "longitude") -> Column:
    """Both present, inside the valid ranges and not the (0, 0) placeholder."""
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    return (
        la.isNotNull()
        & lo.isNotNull()
        & la.between(-90.0, 90.0)
        & lo.between(-180.0, 180.0)
        & ~((la == 0.0) & (lo == 0.0))
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius EARTH_RADIUS_KM."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return 2 * F.lit(EARTH_RADIUS_KM) * F.asin(F.sqrt(a))
