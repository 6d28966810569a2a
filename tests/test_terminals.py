"""Terminal bursts, points of compromise and category limits against plain Python over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from cardsentry.operators import profiles as P
from cardsentry.operators import terminals as T

START = dt.datetime(2024, 1, 5, 22, 0)
READS = "pos_id long, card_id string, read_at timestamp"


@pytest.fixture(scope="module")
def reads():
    """Random reads around midnight, with repeats, nulls and card ids that end in '.0'."""
    rng = random.Random(3)
    rows = [(rng.randrange(4), f"c{rng.randrange(12)}" + rng.choice(["", "", ".0"]),
             START + dt.timedelta(seconds=rng.randrange(0, 18_000, 30))) for _ in range(900)]
    return rows + rows[:40] + [(None, "c1", START), (1, None, START), (1, "c1", None)]


def _usable(reads):
    return {(p, c.removesuffix(".0"), t) for p, c, t in reads if None not in (p, c, t)}


def test_bursts_equal_counting_each_span(spark, reads):
    span, least = dt.timedelta(minutes=10), 6
    counts = defaultdict(list)
    usable = _usable(reads)
    for p, _, t in usable:
        counts[p].append((len({c for q, c, s in usable if q == p and t - span < s <= t}), t))
    want = {}
    for p, found in counts.items():
        most = max(n for n, _ in found)
        if most >= least:
            want[p] = (min(t for n, t in found if n >= least), most, min(t for n, t in found if n == most))
    got = {r[0]: tuple(r)[1:] for r in T.terminal_bursts(spark.createDataFrame(reads, READS), span, least).collect()}
    assert want and got == want
    assert T.terminal_bursts(spark.createDataFrame([], READS)).count() == 0


def test_compromise_points_equal_checking_each_card(spark, reads):
    rng = random.Random(4)
    span = dt.timedelta(days=1)
    frauds = [(f"c{rng.randrange(12)}", START + dt.timedelta(seconds=rng.randrange(-200_000, 200_000, 30))) for _ in range(9)]
    first = {}
    for p, c, t in _usable(reads):
        first[p, c] = min(t, first.get((p, c), t))
    frauds.append(("c3", first[0, "c3"]))  # at the very time of a read: counts as before it
    clean, hit = defaultdict(int), defaultdict(int)
    for (p, c), t in first.items():
        if not any(k == c and t - span <= f <= t for k, f in frauds):
            clean[p] += 1
            hit[p] += any(k == c and t < f <= t + span for k, f in frauds)
    rate = sum(hit.values()) / sum(clean.values())
    ledger = spark.createDataFrame(
        [(c, t, "FRAUD") for c, t in frauds] + [("c5", START, "GENUINE"), (None, START, "FRAUD"), ("c5", None, "FRAUD")],
        "card_id string, transaction_dt timestamp, status string")
    got = {r.pos_id: r for r in T.compromise_points(spark.createDataFrame(reads, READS), ledger, days=1).collect()}
    assert rate > 0 and {p: (r.n_clean, r.n_hit) for p, r in got.items()} == {p: (clean[p], hit[p]) for p in clean}
    for p, r in got.items():
        assert r.hit_rate == pytest.approx(hit[p] / clean[p]) and r.lift == pytest.approx(hit[p] / clean[p] / rate)
    none = T.compromise_points(spark.createDataFrame(reads, READS), ledger.where("status = 'GENUINE'")).collect()
    assert none and all(r.n_hit == 0 and r.lift is None for r in none)


def test_category_limits_take_the_newest_amounts_of_each_category(spark):
    day = dt.timedelta(days=1)
    rows = [(i, "a", 7, 100 + i, START + i * day, "GENUINE") for i in range(12)]
    rows += [(20, "a", 8, 50, START, "GENUINE"), (21, "a", 9, 1, START, "GENUINE"), (22, "a", None, 1, START, "GENUINE"),
             (23, "a", 8, 900, START, "FRAUD"), (24, "a", 10, 1, START, "GENUINE")]
    history = spark.createDataFrame(
        rows, "row_id long, card_id string, pos_id long, amount long, transaction_dt timestamp, status string")
    shops = spark.createDataFrame([(7, "0315"), (8, " 0042\n"), (9, " "), (11, "0001")], "pos_id long, category string")
    got = {r.category: (r.n_amounts, r.ucl) for r in P.category_limits(history, shops).collect()}
    assert got == {"0315": (10, pytest.approx(106.5 + 3 * 8.25 ** 0.5)), "0042": (1, 50.0)}
