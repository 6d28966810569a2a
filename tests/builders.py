"""Small input tables built in tests; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

T0 = dt.datetime(2024, 1, 21, 9, 30, 0)
FMT = "%d-%m-%Y %H:%M:%S"

MESSAGE_SCHEMA = ("msg_id long, topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, "
                  "msg_key string, value binary")
LOOKUP_SCHEMA = ("load_file string, loaded_at timestamp, line_no long, card_id string, member_id string, "
                 "transaction_dt string, score string, postcode string, ucl string")
GAZETTEER_SCHEMA = "line_no long, zip string, lat string, lon string, city string, state string"

# A small gazetteer: 10001 and 10002 are 111.190 km apart, 90001 is 3,923.418 km from 10001,
# 99998 has no latitude and 99999 an impossible one.
GAZETTEER = [
    (0, "10001", "40.0", "-74.0", "x", "x"),
    (1, "10002", "41.0", "-74.0", "x", "x"),
    (2, "90001", "34.0", "-118.0", "x", "x"),
    (3, "99998", "n/a", "-74.0", "x", "x"),
    (4, "99999", "95.0", "-74.0", "x", "x"),
    (5, "10001", "10.0", "10.0", "x", "x"),
]


def payload(card, amount, postcode, when, member="1", pos="500001", **extra) -> bytes:
    body = {"card_id": card, "member_id": member, "amount": amount, "postcode": postcode, "pos_id": pos,
            "transaction_dt": when.strftime(FMT) if isinstance(when, dt.datetime) else when}
    body.update(extra)
    return json.dumps(body).encode("utf-8")


def messages(spark, values):
    """One record per payload, arriving one second apart in list order."""
    rows = [(i, "t", 0, i, T0 + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def profile_row(card, score="500", ucl="1000", postcode="10001", when="2024-01-21T09:30:00.000Z", line=2,
                load="look_up_table_20231201.csv", loaded_at=dt.datetime(2023, 12, 1, 2)):
    return (load, loaded_at, line, card, "1", when, score, postcode, ucl)


def lookup(spark, rows):
    return spark.createDataFrame(rows, LOOKUP_SCHEMA)


def gazetteer(spark):
    return spark.createDataFrame(GAZETTEER, GAZETTEER_SCHEMA)
