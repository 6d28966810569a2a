"""Queries keep working on tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from cardsentry.plans import history, profiles, scoring


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_sequential_covers_every_record_on_odd_tables(spark, odd_dir):
    from cardsentry.sources import tables as S

    assert scoring.score_sequential(spark, odd_dir).count() == S.card_messages(spark, odd_dir).count()
