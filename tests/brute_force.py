"""A plain-Python sequential fold, used as the brute-force answer in tests."""

from __future__ import annotations

import math

import pandas as pd

KM_PER_DEGREE = 60 * 1.1515 * 1.609344


def _missing(v) -> bool:
    return v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def _km(a, b, c, d):
    if any(_missing(v) for v in (a, b, c, d)):
        return None
    if a == c and b == d:
        return 0.0
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin(p1) * math.sin(p2) + math.cos(p1) * math.cos(p2) * math.cos(math.radians(b - d))
    return math.degrees(math.acos(max(-1.0, min(1.0, x)))) * KM_PER_DEGREE


def fold(pdf: pd.DataFrame, order: list[str]) -> dict:
    """Status per txn_id, folding each card's rows in ``order`` from its profile state."""
    out = {}
    for _, g in pdf.groupby(pdf.card_id.fillna("<none>"), sort=False):
        g = g.sort_values(order)
        first = g.iloc[0]
        state = (first.last_transaction_dt, first.last_lat, first.last_lon) if first.matched else (None, None, None)
        for r in g.itertuples():
            error = _missing(r.amount) or _missing(r.transaction_dt) or bool(r.malformed)
            over = not _missing(r.amount) and not _missing(r.ucl) and r.amount > r.ucl
            low = not _missing(r.score) and r.score < 200
            speed = -1.0
            if not _missing(state[0]) and not _missing(r.transaction_dt):
                h = abs((r.transaction_dt - state[0]).total_seconds()) / 3600
                km = _km(state[1], state[2], r.lat, r.lon)
                speed = -1.0 if h == 0 else (None if km is None else km / h)
            fast = speed is not None and speed > 900
            status = "error" if error else ("FRAUD" if (over or low or fast) else "GENUINE")
            out[r.txn_id] = status
            if status == "GENUINE":
                state = (r.transaction_dt, r.lat, r.lon)
    return out


def snapshot(pdf: pd.DataFrame) -> dict:
    """Status and speed per txn_id, every row scored against its profile state alone."""
    out = {}
    for r in pdf.itertuples():
        error = _missing(r.amount) or _missing(r.transaction_dt) or bool(r.malformed)
        over = not _missing(r.amount) and not _missing(r.ucl) and r.amount > r.ucl
        low = not _missing(r.score) and r.score < 200
        speed = -1.0
        if not _missing(r.last_transaction_dt) and not _missing(r.transaction_dt):
            h = abs((r.transaction_dt - r.last_transaction_dt).total_seconds()) / 3600
            km = _km(r.last_lat, r.last_lon, r.lat, r.lon)
            speed = -1.0 if h == 0 else (None if km is None else km / h)
        fast = speed is not None and speed > 900
        out[r.txn_id] = ("error" if error else ("FRAUD" if (over or low or fast) else "GENUINE"), speed)
    return out
