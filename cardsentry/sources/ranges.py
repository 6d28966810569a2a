"""Parallel range reads of a relational extract, as a partitioned JDBC read does them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_predicates(lower: int, upper: int, num_ranges: int, column: str) -> list[str]:
    """SQL predicates that split [lower, upper] into ``num_ranges`` disjoint ranges.

    The first range also takes values below ``lower`` and the last those above
    ``upper``, and nulls go to the first, so every row matches exactly one range.
    """
    num_ranges = max(1, num_ranges)
    step = max(1, (upper - lower + 1 + num_ranges - 1) // num_ranges)
    bounds = [lower + i * step for i in range(1, num_ranges)]
    bounds = [b for b in bounds if b <= upper]
    preds = []
    lo = None
    for b in bounds:
        preds.append(f"{column} < {b}" if lo is None else f"{column} >= {lo} AND {column} < {b}")
        lo = b
    preds.append(f"{column} >= {lo}" if lo is not None else "TRUE")
    preds[0] = f"({preds[0]}) OR {column} IS NULL"
    return preds


def read_in_ranges(source: DataFrame, column: str, num_ranges: int) -> DataFrame:
    """Read ``source`` as ``num_ranges`` range-filtered scans of ``column``, unioned.

    The bounds come from a min/max aggregate, which the Parquet scan answers
    from footers; each range filter is pushed into its own scan.
    """
    bounds = source.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return source
    parts = [source.where(p) for p in range_predicates(int(bounds["lo"]), int(bounds["hi"]), num_ranges, column)]
    return reduce(DataFrame.unionByName, parts)


def read_jdbc_in_ranges(
    spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int, num_ranges: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table over JDBC in ``num_ranges`` parallel ranges of ``column``."""
    return spark.read.jdbc(
        url=url, table=table, column=column, lowerBound=lower, upperBound=upper, numPartitions=num_ranges,
        properties=properties or {},
    )
