"""Plan shape: scoring stays in the JVM, nothing is a Cartesian product, inputs are pruned."""

from __future__ import annotations

import pytest

from cardsentry.plans import geo, reports, scoring
from cardsentry.sources.ranges import range_predicates, read_in_ranges


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [scoring.score_snapshot, scoring.classify_status, geo.postcode_distance,
                                   reports.card_spend_daily])
def test_no_python_and_no_cartesian(spark, tiny_dir, query):
    plan = _plan(query(spark, tiny_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_sequential_plan_has_no_cartesian(spark, tiny_dir):
    plan = _plan(scoring.score_sequential(spark, tiny_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_range_predicates_cover_each_row_once(spark):
    df = spark.createDataFrame([(i,) for i in [None, -5, 0, 1, 7, 99, 100, 101, 1000]], "k long")
    for n in (1, 3, 8, 50):
        got = sorted((r.k is None, r.k or 0) for r in read_in_ranges(df, "k", n).collect())
        assert got == sorted((r.k is None, r.k or 0) for r in df.collect())
    assert len(range_predicates(0, 100, 4, "k")) == 4
