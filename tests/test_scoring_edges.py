"""Rule thresholds and the feedback of genuine verdicts, on hand-built rows."""

from __future__ import annotations

import datetime as dt


from builders import T0, gazetteer, lookup, messages, payload, profile_row
from cardsentry.operators import scoring as SC

H = dt.timedelta(hours=1)


def _score(spark, values, profiles, sequential=False):
    enriched = SC.enriched_messages(messages(spark, values), lookup(spark, profiles), gazetteer(spark))
    scored = SC.score_sequential(enriched, num_chunks=3) if sequential else SC.score_snapshot(enriched)
    return {r.txn_id: r for r in scored.collect()}


def test_thresholds_in_snapshot_mode(spark):
    cards = {f"40000000000000{i:02d}": i for i in range(20)}
    c = list(cards)
    profiles = [profile_row(k + ".0" if i % 2 else k, line=i + 2) for i, k in enumerate(c)]
    profiles[2] = profile_row(c[2], score="200", line=4)
    profiles[3] = profile_row(c[3], score="199", line=5)
    profiles[9] = profile_row(c[9], ucl="", line=11)
    profiles[10] = profile_row(c[10], ucl="abc", line=12)
    values = [
        payload(c[0], "1000", "10001", T0 + H),                              # 0 equal to the limit
        payload(c[1], "1001", "10001", T0 + H),                              # 1 above the limit
        payload(c[2], "100", "10001", T0 + H),                               # 2 score 200
        payload(c[3], "100", "10001", T0 + H),                               # 3 score 199
        payload(c[4], "100", "10002", T0 + dt.timedelta(seconds=445)),       # 4 899.5 km/h
        payload(c[5], "100", "10002", T0 + dt.timedelta(seconds=444)),       # 5 901.5 km/h
        payload(c[6], "100", "90001", T0),                                   # 6 no elapsed time
        payload(c[7], "100", "90001", T0 - 4 * H),                           # 7 980.9 km/h, earlier
        payload("4999999999999999", "0", "10001", T0 + H),                   # 8 unknown card
        payload(c[9], "5000", "10001", T0 + H),                              # 9 blank limit
        payload(c[10], "100", "10001", T0 + H),                              # 10 malformed limit
        payload(c[11], None, "10001", T0 + H),                               # 11 no amount
        payload(c[12], "100", "10001", "31-02-2024 00:00:00"),               # 12 impossible date
        payload(c[13], "1000.99", "10001", T0 + H),                          # 13 fraction truncated
        payload(c[14], "100", "99998", T0 + H),                              # 14 unusable coordinates
        payload(c[15], "100", "12345", T0 + H),                              # 15 unlisted postcode
        b"not json at all",                                                  # 16 junk
        payload(None, "100", "10001", T0 + H),                               # 17 null card
    ]
    got = _score(spark, values, profiles)
    want = ["GENUINE", "FRAUD", "GENUINE", "FRAUD", "GENUINE", "FRAUD", "GENUINE", "FRAUD", "FRAUD", "GENUINE",
            "error", "error", "error", "GENUINE", "GENUINE", "GENUINE", "error", "FRAUD"]
    assert [got[i].status for i in range(len(values))] == want
    assert got[6].speed == -1.0
    assert round(got[4].speed, 1) == 899.5
    assert got[14].distance_km is None and got[15].distance_km is None


def test_feedback_moves_state_only_on_genuine(spark):
    card = "4000000000000001"
    values = [
        payload(card, "100", "90001", T0 + 5 * H),  # 784.7 km/h from the profile: genuine, state moves
        payload(card, "100", "10001", T0 + 6 * H),  # 3,923 km in one hour: fraud, state stays
        payload(card, "100", "90001", T0 + 7 * H),  # compared with the first row: genuine
    ]
    snap = _score(spark, values, [profile_row(card)])
    seq = _score(spark, values, [profile_row(card)], sequential=True)
    assert [snap[i].status for i in range(3)] == ["GENUINE", "GENUINE", "GENUINE"]
    assert [seq[i].status for i in range(3)] == ["GENUINE", "FRAUD", "GENUINE"]
    assert seq[2].last_postcode == 90001 and seq[2].last_transaction_dt == T0 + 5 * H


def test_late_genuine_moves_state_back(spark):
    card = "4000000000000002"
    values = [payload(card, "100", "10001", T0 - H), payload(card, "100", "10002", T0 + H)]
    seq = _score(spark, values, [profile_row(card)], sequential=True)
    assert seq[0].status == "GENUINE"
    assert seq[1].last_transaction_dt == T0 - H


def test_unknown_card_never_gains_state(spark):
    values = [payload("4111111111111111", "0", "10001", T0 + i * H) for i in range(3)]
    seq = _score(spark, values, [profile_row("4000000000000001")], sequential=True)
    assert all(r.status == "FRAUD" and r.last_postcode is None for r in seq.values())
