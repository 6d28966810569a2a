"""Made-up inputs that are rare but legal: odd quotes, odd numbers, huge amounts, old files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardsentry.functions.numbers import lenient_double, malformed_number
from cardsentry.operators import history as H
from cardsentry.operators import profiles as P

LOOKUP = ("load_file string, loaded_at timestamp, line_no long, card_id string, member_id string, "
          "transaction_dt string, score string, postcode string, ucl string")


def test_csv_fields(spark):
    cases = {
        'a,"b,c",d': ["a", "b,c", "d"],
        '"x ""y"" z",,': ['x "y" z', "", ""],
        '4111,12,"500,1,2': ["4111", "12", '"500', "1", "2"],
        "": [""],
        ",".join(['"1,2"'] * 20000): ["1,2"] * 20000,
        '"' + '""' * 20000 + '",b': ['"' * 20000, "b"],
    }
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(cases)], "file_name string, line_no long, line string")
    got = {r.line_no: r.fields for r in H.split_lines(df).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_only_decimal_numbers_are_numbers(spark):
    good = {"12": 12.0, " -1.5 ": -1.5, "1.2E+04": 12000.0, "\t7\n": 7.0, ".5": 0.5}
    bad = ["12d", "1f", "0x1p3", "inf", "abc", "1 2"]
    missing = ["", "\t", "nan", None]
    df = spark.createDataFrame([(t,) for t in [*good, *bad, *missing]], "t string")
    got = {r.t: (r.n, r.bad) for r in df.select("t", lenient_double(F.col("t")).alias("n"), malformed_number(F.col("t")).alias("bad")).collect()}
    assert got == {**{t: (n, False) for t, n in good.items()}, **dict.fromkeys(bad, (None, True)), **dict.fromkeys(missing, (None, False))}


def test_as_of_is_a_utc_instant():
    assert P.DEFAULT_AS_OF.timestamp() == 1704844800
