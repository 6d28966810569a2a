"""The previous row of a key is found across batches and partitions; null keys have none."""

from __future__ import annotations

import pytest

from cardsentry.operators.previous import with_previous


@pytest.mark.parametrize("chunks", [1, 6])
def test_previous_rows_equal_a_plain_loop(spark, chunks):
    # One key holds most rows; every fifth value and some keys are null.
    rows = [(None if i % 11 == 0 else "hot" if i % 3 else f"k{i % 4}", i, None if i % 5 == 0 else str(i)) for i in range(300)]
    want, last = {}, {}
    for key, i, value in rows:
        want[i] = last.get(key) if key else None
        last[key] = value
    df = spark.createDataFrame(rows, "k string, i long, v string")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r.i: r.prev_v for r in with_previous(df, "k", ["i"], ["v"], chunks).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert got == want
