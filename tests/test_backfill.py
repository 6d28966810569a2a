"""Backfill equals one sequential run, resumes where it stopped and keeps to its own records."""

from __future__ import annotations

import datetime as dt
from unittest.mock import DEFAULT, Mock, patch

import pytest

from builders import T0, gazetteer, lookup, messages, payload, profile_row
from cardsentry.jobs.backfill import BackfillLayout, record_input, run_backfill
from cardsentry.operators.messages import typed_transactions
from cardsentry.operators.profiles import latest_profiles, parse_profiles
from cardsentry.operators.scoring import enrich_transactions, gazetteer_coordinates, score_sequential
from cardsentry.plans.inputs import coordinates, current_profiles
from cardsentry.sources.tables import card_messages, read_table


def test_a_run_resumes_only_with_its_own_input(spark, tiny_dir, scratch):
    messages, layout = read_table(spark, tiny_dir, "card_messages"), BackfillLayout(f"{scratch}/january")
    record_input(messages, layout, 3600)
    record_input(messages.repartition(3), layout, 3600)
    for other, seconds in ((messages.limit(5), 3600), (messages, 60), (messages.limit(0), 3600)):
        with pytest.raises(ValueError, match="its own name"):
            record_input(other, layout, seconds)


def test_an_empty_topic_has_no_verdicts(spark, tiny_dir, scratch):
    messages = read_table(spark, tiny_dir, "card_messages").limit(0)
    profiles = latest_profiles(parse_profiles(read_table(spark, tiny_dir, "lookup_rows")))
    got = run_backfill(messages, profiles, coordinates(spark, tiny_dir), BackfillLayout(f"{scratch}/none"))
    assert got.count() == 0 and "status" in got.columns


def test_stopped_run_resumes_after_its_last_slice(spark, scratch):
    # Made-up records of one card, one a day: near, too far away for the time since, near.
    card, day = "5000000000000001", dt.timedelta(days=1)
    values = [payload(card, 10, 10001, T0), payload(card, 10, 90001, T0 + day / 12), payload(card, 10, 90001, T0 + day)]
    profiles = latest_profiles(parse_profiles(lookup(spark, [profile_row(card)])))
    args = messages(spark, values), profiles, gazetteer_coordinates(gazetteer(spark)), BackfillLayout(f"{scratch}/stopped")
    stopping = Mock(wraps=score_sequential, side_effect=[DEFAULT, RuntimeError("stopped")])
    with patch("cardsentry.jobs.backfill.score_sequential", stopping), pytest.raises(RuntimeError, match="stopped"):
        run_backfill(*args, slice_seconds=3600)
    with patch("cardsentry.jobs.backfill.score_sequential", Mock(wraps=score_sequential)) as resumed:
        got = {r.txn_id: r.status for r in run_backfill(*args, slice_seconds=3600).collect()}
    assert resumed.call_count == 2
    assert got == {0: "GENUINE", 1: "FRAUD", 2: "GENUINE"}


@pytest.mark.parametrize("most", [3, 2])
def test_a_slice_has_the_partitions_its_rows_need_and_cuts_busy_cards(spark, scratch, most):
    # Made-up records: three of one card on one day, the second too far away for the time since, and one of no known card.
    card, hour = "5000000000000001", dt.timedelta(hours=1)
    values = [payload(card, 10, 10001, T0), payload(card, 10, 90001, T0 + hour), payload(card, 10, 10002, T0 + 2 * hour),
              payload("7", 10, 10001, T0)]
    profiles = latest_profiles(parse_profiles(lookup(spark, [profile_row(card)])))
    scoring = Mock(wraps=score_sequential)
    with patch.multiple("cardsentry.jobs.backfill", score_sequential=scoring, TASK_ROWS=2, WHOLE_CARD_ROWS=most):
        got = run_backfill(messages(spark, values), profiles, gazetteer_coordinates(gazetteer(spark)),
                           BackfillLayout(f"{scratch}/busy"))
    assert {r.txn_id: r.status for r in got.collect()} == {0: "GENUINE", 1: "FRAUD", 2: "GENUINE", 3: "FRAUD"}
    assert [(c.args[2], c.kwargs) for c in scoring.call_args_list] == [(2, {"whole_cards": most == 3})]
