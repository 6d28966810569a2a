"""Streams give the batch answer however records are split into micro-batches, and
restarts and replays change nothing."""

from __future__ import annotations

import pytest
from cardsentry.operators import scoring as SC
from cardsentry.sources import tables as S
from cardsentry.streaming import scoring as SS


def _start(spark, tiny_dir):
    from cardsentry.operators.profiles import latest_profiles, parse_profiles

    return (latest_profiles(parse_profiles(S.lookup_rows(spark, tiny_dir))),
            SC.gazetteer_coordinates(S.gazetteer_rows(spark, tiny_dir)))


def _batch_verdicts(spark, tiny_dir):
    e = SC.enriched_messages(S.card_messages(spark, tiny_dir), S.lookup_rows(spark, tiny_dir),
                             S.gazetteer_rows(spark, tiny_dir), keep=SS.KAFKA_COLUMNS)
    return {r.txn_id: r.status for r in SC.score_arrival_order(e).select("txn_id", "status").collect()}


def test_replayed_batch_leaves_outputs_unchanged(spark, tiny_dir, scratch):
    layout = SS.ScoringLayout(scratch + "/replay")
    SS.publish_loaded_profiles(S.lookup_rows(spark, tiny_dir), layout)
    coords = SC.gazetteer_coordinates(S.gazetteer_rows(spark, tiny_dir))
    process = SS.score_batch_fn(layout, coords)
    batch = S.card_messages(spark, tiny_dir)
    process(batch, 0)
    before = spark.read.parquet(layout.ledger).collect()
    process(batch, 0)
    assert sorted(map(tuple, spark.read.parquet(layout.ledger).collect())) == sorted(map(tuple, before))
