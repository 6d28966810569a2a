"""Queries over point-of-sale terminals: bursts, points of compromise and limits per kind of shop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import profiles as P
from cardsentry.operators import terminals as T
from cardsentry.plans.inputs import history, session
from cardsentry.plans.scoring import ledger_union
from cardsentry.session import new_work_dir
from cardsentry.sinks.tables import read_table, replace_table
from cardsentry.sources import tables as S


def terminal_burst(spark: SparkSession, data_dir: str, span: dt.timedelta = dt.timedelta(minutes=10),
                   min_cards: int = 10) -> DataFrame:
    """Terminals seen with many distinct cards within minutes, a sign of skimming."""
    session(spark)
    return T.terminal_bursts(S.terminal_reads(spark, data_dir), span, min_cards)


def compromise_points(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Terminals after which clean cards turn fraudulent more often than elsewhere."""
    session(spark)
    return T.compromise_points(S.terminal_reads(spark, data_dir), ledger_union(spark, data_dir), days)


def category_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control limits per card and merchant category, stored as a table for lookups."""
    session(spark)
    root = new_work_dir(spark, "category-limits")
    replace_table(P.category_limits(history(spark, data_dir), S.terminals(spark, data_dir)), root)
    return read_table(spark, root)
