"""Whole-table replacement and the load jobs."""

from __future__ import annotations
from cardsentry.sinks.tables import read_table, replace_table


def test_replace_table_switches_snapshots(spark, scratch):
    root = scratch + "/t"
    replace_table(spark.range(3).toDF("x"), root)
    replace_table(spark.range(5).toDF("x"), root)
    assert read_table(spark, root).count() == 5
