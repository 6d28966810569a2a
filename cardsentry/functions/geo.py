"""Great-circle distance, elapsed time and implied travel speed as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsentry.config import (
    KM_PER_STATUTE_MILE,
    NAUTICAL_MILES_PER_DEGREE,
    STATUTE_MILES_PER_NAUTICAL_MILE,
)
from cardsentry.functions.times import seconds_between

# Degrees of arc to kilometres, as one double literal for the optimizer to fold.
KM_PER_DEGREE = NAUTICAL_MILES_PER_DEGREE * STATUTE_MILES_PER_NAUTICAL_MILE * KM_PER_STATUTE_MILE


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """Both present, latitude within [-90, 90] and longitude within [-180, 180]."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(F.lit(-90.0), F.lit(90.0))
        & lon.between(F.lit(-180.0), F.lit(180.0))
    )


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Spherical law of cosines in km; null when any coordinate is null.

    The cosine is clamped to [-1, 1] against rounding, but only when all four
    inputs are present: ``least``/``greatest`` skip nulls, so clamping a null
    would turn an unknown point into one on the far side of the earth.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    cos_arc = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(F.radians(lon1 - lon2))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cos_arc))
    km = F.degrees(F.acos(clamped)) * F.lit(KM_PER_DEGREE)
    present = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    # The same point is exactly 0 km away; rounding in acos would leave about 1e-4.
    same = (lat1 == lat2) & (lon1 == lon2)
    return F.when(present, F.when(same, F.lit(0.0)).otherwise(km))


def elapsed_hours(later: Column, earlier: Column) -> Column:
    """Signed hours between two times in whole seconds; null when either is null."""
    return seconds_between(later, earlier) / F.lit(3600.0)


def travel_speed(distance_km: Column, hours_abs: Column) -> Column:
    """km/h; -1 when the elapsed time is null or zero, null when the distance is unknown."""
    return (
        F.when(hours_abs.isNull() | (hours_abs <= F.lit(0.0)), F.lit(-1.0))
        .otherwise(distance_km / hours_abs)
    )
