"""Coordinates, distance, elapsed time and travel speed for profiled transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.geo import elapsed_hours, great_circle_km, travel_speed
from cardsentry.operators.ordering import checked_broadcast


def coordinate_lookup(usable: DataFrame) -> DataFrame:
    """The (postcode, lat, lon) lookup side, broadcast when its size is within bounds.

    The gazetteer is lookup data of fixed size (one row per postcode), so
    broadcasting it avoids shuffling the transactions; the row count is checked
    first and a shuffle join is used beyond the limit.
    """
    return checked_broadcast(usable.select("postcode", "lat", "lon"))


def attach_coordinates(df: DataFrame, coords: DataFrame, postcode_col: str, lat_col: str, lon_col: str) -> DataFrame:
    """Left-join usable coordinates for ``postcode_col`` as ``lat_col``/``lon_col``."""
    side = coords.select(
        F.col("postcode").alias(f"_{postcode_col}_key"), F.col("lat").alias(lat_col), F.col("lon").alias(lon_col)
    )
    return df.join(side, df[postcode_col] == side[f"_{postcode_col}_key"], "left").drop(f"_{postcode_col}_key")


def with_both_coordinates(df: DataFrame, coords: DataFrame) -> DataFrame:
    """Coordinates of the current postcode (lat, lon) and of the last genuine one (last_lat, last_lon)."""
    df = attach_coordinates(df, coords, "postcode", "lat", "lon")
    return attach_coordinates(df, coords, "last_postcode", "last_lat", "last_lon")


def with_movement(df: DataFrame) -> DataFrame:
    """Add distance_km, time_diff_hours, time_diff_hours_abs and speed from the attached state."""
    return (
        df.withColumn("distance_km", great_circle_km(F.col("last_lat"), F.col("last_lon"), F.col("lat"), F.col("lon")))
        .withColumn("time_diff_hours", elapsed_hours(F.col("transaction_dt"), F.col("last_transaction_dt")))
        .withColumn("time_diff_hours_abs", F.abs(F.col("time_diff_hours")))
        .withColumn("speed", travel_speed(F.col("distance_km"), F.col("time_diff_hours_abs")))
    )
