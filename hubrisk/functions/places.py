"""Distances between places on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def great_circle_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Kilometres between two places given in degrees, on a sphere; NULL if a coordinate is."""
    north = F.sin(F.radians(other_latitude - latitude) / 2)
    east = F.sin(F.radians(other_longitude - longitude) / 2)
    chord = north * north + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * east * east
    # ``least`` skips NULLs, so the rounding guard must not see a missing coordinate.
    return F.when(chord.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))
