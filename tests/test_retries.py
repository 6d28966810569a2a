"""Producer retries are dropped by whole-batch joins, however the copies are spread over micro-batches."""

from __future__ import annotations

import datetime as dt

from builders import MESSAGE_SCHEMA, T0
from cardsentry.streaming.dedup import first_copies, keep_first_copies


def _batch(spark, rows):
    """Records of (msg_id, seconds after the start, key, payload)."""
    return spark.createDataFrame([(i, "t", 0, i, T0 + dt.timedelta(seconds=s), key, value) for i, s, key, value in rows],
                                 MESSAGE_SCHEMA)


def _ids(kept):
    return sorted(r.msg_id for r in kept.collect())


def test_copies_are_dropped_within_and_across_batches(spark, scratch):
    root = f"{scratch}/kept"
    # Made-up payloads; record 1 is the earliest of its group although record 0 has the smaller id.
    first = _batch(spark, [(0, 9, "k", b"a"), (1, 5, "k", b"a"), (2, 6, None, b"a"), (3, 7, None, b"a"), (4, 8, "k", None),
                           (5, 8, "k", None)])
    later = _batch(spark, [(6, 900_000, "k", b"a"), (7, 900_001, None, b"a"), (8, 900_002, "k", b"b"), (9, 900_003, "k", None),
                           (10, 900_004, "j", b"a")])
    assert _ids(keep_first_copies(first, root, 0)) == [1, 2, 4, 5]
    assert _ids(keep_first_copies(later, root, 1)) == [8, 9, 10]
    # Running a batch again, also an older one, changes nothing.
    assert _ids(keep_first_copies(later, root, 1)) == [8, 9, 10]
    assert _ids(keep_first_copies(first, root, 0)) == [1, 2, 4, 5]


def test_no_python_runs_for_each_payload(spark):
    plan = first_copies(_batch(spark, [(0, 0, "k", b"a")]))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Arrow" not in plan
