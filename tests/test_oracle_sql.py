"""Queries compared with DuckDB SQL that states their result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from cardsentry.plans import history, profiles

TABLES = ("card_messages", "history_lines", "lookup_rows", "gazetteer_rows", "member_scores")


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None) if v.tzinfo else v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(pdf, cols):
    return sorted((tuple(_norm(x) for x in r) for r in pdf[cols].itertuples(index=False, name=None)), key=repr)


@pytest.fixture(scope="module")
def con(small_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t + '.parquet')}')")
    return c


def test_profile_versions_follow_load_order(spark, small_dir, con):
    got = profiles.profile_parse(spark, small_dir).select("load_file", "line_no", "card_id", "version").toPandas()
    want = con.execute(profiles.PROFILE_VERSION_ORDER_SQL).fetch_df()
    assert _rows(got, list(got.columns)) == _rows(want, list(got.columns))
