"""Defaults shared by the screening rules, parsers and table layouts."""

from __future__ import annotations

from dataclasses import dataclass

# Credit scores below this value are flagged.
MIN_SCORE = 200.0
# Implied travel speeds above this many km/h are flagged.
MAX_SPEED_KMH = 900.0
# The control limit uses this many of a card's most recent genuine amounts ...
UCL_WINDOW = 10
# ... and this many population standard deviations above their mean.
UCL_SIGMAS = 3.0
# The profile table keeps this many versions per card.
PROFILE_VERSIONS_KEPT = 5

# Event-time layout of transaction messages and history exports.
TRANSACTION_TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"
# Profile-file layouts of the last genuine transaction time.
PROFILE_TIME_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
PROFILE_TIME_PLAIN_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Layout of the event time inside ledger row keys.
LEDGER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Verdict labels.
FRAUD = "FRAUD"
GENUINE = "GENUINE"
ERROR = "error"

# Great-circle conversion: degrees of arc to statute miles, then miles to km.
NAUTICAL_MILES_PER_DEGREE = 60.0
STATUTE_MILES_PER_NAUTICAL_MILE = 1.1515
KM_PER_STATUTE_MILE = 1.609344
# The largest distance the formula can produce (half the circumference).
MAX_DISTANCE_KM = 180.0 * NAUTICAL_MILES_PER_DEGREE * STATUTE_MILES_PER_NAUTICAL_MILE * KM_PER_STATUTE_MILE


@dataclass(frozen=True)
class RuleParams:
    """Thresholds of the three screening rules."""

    min_score: float = MIN_SCORE
    max_speed_kmh: float = MAX_SPEED_KMH


@dataclass(frozen=True)
class UclParams:
    """Window length and sigma multiplier of the upper control limit."""

    n: int = UCL_WINDOW
    k: float = UCL_SIGMAS
