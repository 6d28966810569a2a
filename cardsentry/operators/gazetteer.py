"""The postcode gazetteer: typing, first-line-wins deduplication and coordinate checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.geo import valid_coordinates
from cardsentry.functions.numbers import lenient_double, truncated_integer


def parse_gazetteer(rows: DataFrame) -> DataFrame:
    """postcode as an integer (leading zeros vanish), lat and lon as doubles or null."""
    return rows.select(
        "line_no",
        truncated_integer(F.col("zip"), "int").alias("postcode"),
        lenient_double(F.col("lat")).alias("lat"),
        lenient_double(F.col("lon")).alias("lon"),
    )


def first_match(parsed: DataFrame) -> DataFrame:
    """One row per postcode from its smallest line_no, bad coordinates included."""
    return (
        parsed.where(F.col("postcode").isNotNull())
        .groupBy("postcode")
        .agg(F.min(F.struct("line_no", "lat", "lon")).alias("_f"))
        .select("postcode", F.col("_f.line_no").alias("line_no"), F.col("_f.lat").alias("lat"),
                F.col("_f.lon").alias("lon"))
    )


def with_validity(first: DataFrame) -> DataFrame:
    """Add ``valid``: both coordinates present and within range."""
    return first.withColumn("valid", valid_coordinates(F.col("lat"), F.col("lon")))


def usable_coordinates(first: DataFrame) -> DataFrame:
    """Per postcode: ``valid`` and the coordinates, nulled when they are unusable."""
    v = with_validity(first)
    return v.select(
        "postcode", "valid",
        F.when(F.col("valid"), F.col("lat")).alias("lat"),
        F.when(F.col("valid"), F.col("lon")).alias("lon"),
    )


def gazetteer_table(rows: DataFrame) -> DataFrame:
    """The stored lookup table: first line per postcode, coordinates as read, and validity."""
    return with_validity(first_match(parse_gazetteer(rows))).select("postcode", "lat", "lon", "valid")


def gazetteer_issues(parsed: DataFrame) -> DataFrame:
    """Lines with a problem and their first issue: 'repeat', then 'bad_lat', then 'bad_lon'."""
    first = first_match(parsed).select("postcode", F.col("line_no").alias("_first_line"))
    j = parsed.join(first, "postcode", "left")
    lat, lon = F.col("lat"), F.col("lon")
    issue = (
        F.when(F.col("_first_line").isNotNull() & (F.col("line_no") > F.col("_first_line")), F.lit("repeat"))
        .when(lat.isNull() | ~lat.between(F.lit(-90.0), F.lit(90.0)), F.lit("bad_lat"))
        .when(lon.isNull() | ~lon.between(F.lit(-180.0), F.lit(180.0)), F.lit("bad_lon"))
    )
    return j.withColumn("issue", issue).where(F.col("issue").isNotNull()).select("line_no", "postcode", "issue")
