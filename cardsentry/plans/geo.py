"""Queries over the gazetteer and the movement between a card's places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions import geo as GF
from cardsentry.jobs import loads
from cardsentry.operators import enrich as E
from cardsentry.operators import gazetteer as G
from cardsentry.operators import profiles as P
from cardsentry.operators.previous import with_previous
from cardsentry.plans.inputs import coordinates, current_profiles, gazetteer_first, history, session, typed
from cardsentry.session import new_work_dir
from cardsentry.sinks.tables import read_table
from cardsentry.sources import tables as S


def gazetteer_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gazetteer line typed: integer postcode, double coordinates or null."""
    session(spark)
    return G.parse_gazetteer(S.gazetteer_rows(spark, data_dir))


def geo_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """One coordinate pair per postcode: its first line wins."""
    session(spark)
    return gazetteer_first(spark, data_dir).select("postcode", "line_no", "lat", "lon")


def filter_valid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable coordinates per postcode, null when the first line's are unusable."""
    session(spark)
    return G.usable_coordinates(gazetteer_first(spark, data_dir))


def gazetteer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored postcode-to-coordinates table: first line per postcode, with validity."""
    session(spark)
    root = new_work_dir(spark, "gazetteer")
    loads.load_gazetteer(S.gazetteer_rows(spark, data_dir), root)
    return read_table(spark, root)


def gazetteer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer lines that repeat a postcode or have unusable coordinates."""
    session(spark)
    return G.gazetteer_issues(G.parse_gazetteer(S.gazetteer_rows(spark, data_dir)))


def _profiled_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    looked = P.lookup_profile(typed(spark, data_dir), current_profiles(spark, data_dir))
    return E.with_both_coordinates(looked, coordinates(spark, data_dir))


def lookup_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable coordinates of each transaction's postcode and of its card's last genuine postcode."""
    session(spark)
    return _profiled_with_coordinates(spark, data_dir).select(
        "txn_id", "postcode", "last_postcode", "lat", "lon", "last_lat", "last_lon"
    )


def postcode_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle km from the card's last genuine postcode to the transaction's postcode."""
    session(spark)
    return E.with_movement(_profiled_with_coordinates(spark, data_dir)).select("txn_id", "distance_km")


def elapsed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed and absolute hours since the card's last genuine transaction."""
    session(spark)
    looked = P.lookup_profile(typed(spark, data_dir), current_profiles(spark, data_dir))
    h = GF.elapsed_hours(F.col("transaction_dt"), F.col("last_transaction_dt"))
    return looked.select("txn_id", h.alias("time_diff_hours"), F.abs(h).alias("time_diff_hours_abs"))


def travel_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied km/h since the card's last genuine transaction (-1 without elapsed time)."""
    session(spark)
    return E.with_movement(_profiled_with_coordinates(spark, data_dir)).select(
        "txn_id", "distance_km", F.col("time_diff_hours_abs").alias("hours"), "speed"
    )


def postcode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction postcodes with their count, whether listed and whether usable."""
    session(spark)
    counts = typed(spark, data_dir).where(F.col("postcode").isNotNull()).groupBy("postcode") \
        .agg(F.count(F.lit(1)).alias("n_txn"))
    geo = G.with_validity(gazetteer_first(spark, data_dir)).select(
        "postcode", F.lit(True).alias("_listed"), F.col("valid").alias("_valid")
    )
    return counts.join(geo, "postcode", "left").select(
        "postcode", "n_txn", F.coalesce("_listed", F.lit(False)).alias("listed"),
        F.coalesce("_valid", F.lit(False)).alias("valid"),
    )


def history_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and time between each card's consecutive historical transactions."""
    session(spark)
    h = history(spark, data_dir).where(F.col("card_id").isNotNull() & F.col("transaction_dt").isNotNull())
    h = E.attach_coordinates(h, coordinates(spark, data_dir), "postcode", "lat", "lon")
    h = h.withColumn("_t", F.unix_seconds("transaction_dt"))
    prev = with_previous(h, "card_id", ["_t", "row_id"], ["row_id", "transaction_dt", "lat", "lon"])
    prev = prev.where(F.col("prev_row_id").isNotNull())
    return prev.select(
        "row_id", "prev_row_id", "card_id",
        GF.great_circle_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")).alias("distance_km"),
        GF.elapsed_hours(F.col("transaction_dt"), F.col("prev_transaction_dt")).alias("hours"),
    )


# DuckDB SQL stating the gazetteer results, over the raw table registered as a view.
GAZETTEER_LINES_TYPED_SQL = """
SELECT line_no,
       CAST(trunc(TRY_CAST(zip AS DOUBLE)) AS INTEGER) AS postcode,
       CASE WHEN lower(trim(lat)) IN ('', 'nan') OR isnan(TRY_CAST(lat AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(lat AS DOUBLE) END AS lat,
       CASE WHEN lower(trim(lon)) IN ('', 'nan') OR isnan(TRY_CAST(lon AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(lon AS DOUBLE) END AS lon
FROM gazetteer_rows
"""

GAZETTEER_FIRST_LINE_SQL = f"""
WITH typed AS ({GAZETTEER_LINES_TYPED_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY postcode ORDER BY line_no) AS rn FROM typed
           WHERE postcode IS NOT NULL)
SELECT postcode, line_no, lat, lon FROM ranked WHERE rn = 1
"""

GAZETTEER_USABLE_COORDINATES_SQL = f"""
WITH first AS ({GAZETTEER_FIRST_LINE_SQL}),
checked AS (SELECT postcode, lat, lon,
                   coalesce(lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90
                            AND lon BETWEEN -180 AND 180, false) AS valid FROM first)
SELECT postcode, valid, CASE WHEN valid THEN lat END AS lat, CASE WHEN valid THEN lon END AS lon FROM checked
"""

GAZETTEER_TABLE_SQL = f"""
WITH first AS ({GAZETTEER_FIRST_LINE_SQL})
SELECT postcode, lat, lon,
       coalesce(lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180,
                false) AS valid
FROM first
"""

GAZETTEER_ISSUES_SQL = f"""
WITH typed AS ({GAZETTEER_LINES_TYPED_SQL}),
firsts AS (SELECT postcode, min(line_no) AS first_line FROM typed WHERE postcode IS NOT NULL GROUP BY postcode),
tagged AS (
  SELECT t.line_no, t.postcode,
         CASE WHEN f.first_line IS NOT NULL AND t.line_no > f.first_line THEN 'repeat'
              WHEN t.lat IS NULL OR t.lat NOT BETWEEN -90 AND 90 THEN 'bad_lat'
              WHEN t.lon IS NULL OR t.lon NOT BETWEEN -180 AND 180 THEN 'bad_lon' END AS issue
  FROM typed t LEFT JOIN firsts f ON t.postcode = f.postcode)
SELECT line_no, postcode, issue FROM tagged WHERE issue IS NOT NULL
"""
