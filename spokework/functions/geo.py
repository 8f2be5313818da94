"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance between points in degrees, or null if any input is null."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    hav = sin_half_dlat * sin_half_dlat + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * (sin_half_dlon * sin_half_dlon)
    # Floating-point error can push the value outside [0, 1]. `least`/`greatest` would mask nulls.
    clamped = F.when(hav.between(0, 1) | F.isnan(hav), hav).otherwise(F.rint(hav))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))
