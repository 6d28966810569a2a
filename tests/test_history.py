"""History export parsing, set-aside lines, dense row numbering and typing."""

from __future__ import annotations

import datetime as dt

from cardsentry.operators import history as H
from cardsentry.operators.ordering import dense_index

HEADER = "card_id,member_id,amount,postcode,pos_id,transaction_dt,status"
# Lines are made up for the test.
LINES = [
    ("q1.csv", 1, HEADER),
    ("q1.csv", 2, "4000000000000001,1,655,10001,500001,01-01-2023 00:00:00,GENUINE\r"),
    ("q1.csv", 3, '4000000000000001.0,1,"12,345",10001,500001,02-01-2023 00:00:00,fraud '),
    ("q1.csv", 4, ""),
    ("q1.csv", 5, HEADER),
    ("q1.csv", 6, "4000000000000002,2,1.5e2,00501,500002,31-02-2023 00:00:00"),
    ("q1.csv", 7, "4000000000000002,2,99.9,10001,500002,03-01-2023 00:00:00,GENUINE,CHIP,"),
    ("q0.csv", 1, "Card_id,x,y,z,w,v,u"),
    ("q0.csv", 2, "   "),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_parse_and_quarantine(spark):
    parsed = {(r.file_name, r.line_no): r for r in H.parse_history(_lines(spark)).collect()}
    assert sorted(parsed) == [("q0.csv", 1), ("q1.csv", 2), ("q1.csv", 3), ("q1.csv", 7)]
    assert parsed[("q1.csv", 3)].amount == "12,345" and parsed[("q1.csv", 3)].status == "fraud"
    q = {(r.file_name, r.line_no): (r.reason, r.n_fields) for r in H.quarantine_history(_lines(spark)).collect()}
    assert q == {("q1.csv", 4): ("blank", 1), ("q1.csv", 6): ("short", 6), ("q0.csv", 2): ("blank", 1)}


def test_header_filter_is_exact(spark):
    kept = {(r.file_name, r.line_no) for r in H.drop_header_lines(_lines(spark)).collect()}
    assert ("q1.csv", 1) not in kept and ("q1.csv", 5) not in kept and ("q0.csv", 1) in kept and len(kept) == 7


def test_row_ids_are_dense_in_file_order(spark):
    rows = H.load_history(_lines(spark)).orderBy("row_id").collect()
    assert [r.row_id for r in rows] == [0, 1, 2, 3]
    first = rows[1]
    assert first.card_id == "4000000000000001" and first.status == "GENUINE"
    assert first.transaction_dt == dt.datetime(2023, 1, 1)
    assert rows[2].amount is None and rows[2].status == "FRAUD"


def test_dense_index_across_blocks(spark):
    df = spark.createDataFrame([("a", i) for i in range(1, 40, 3)] + [("b", i) for i in range(5, 9)],
                               "g string, pos long")
    got = [r.n for r in dense_index(df, ["g"], "pos", "n", start=1, block_size=4).orderBy("g", "pos").collect()]
    assert got == list(range(1, len(got) + 1))


def test_history_load_counts(spark, small_dir):
    from cardsentry.sources import tables as S

    lines = S.history_lines(spark, small_dir)
    loaded = H.load_history(lines)
    ids = [r.row_id for r in loaded.select("row_id").collect()]
    assert sorted(ids) == list(range(len(ids)))
    total = lines.count()
    headers = lines.count() - H.drop_header_lines(lines).count()
    assert len(ids) + H.quarantine_history(lines).count() + headers == total


def test_hops_and_rebuilt_profiles_match_pandas(spark, small_dir):
    import math

    from cardsentry.operators import profiles as P
    from cardsentry.plans import geo
    from cardsentry.sources import tables as S

    hist = H.load_history(S.history_lines(spark, small_dir))
    pdf = hist.toPandas()
    hops = {r.row_id: r for r in geo.history_hops(spark, small_dir).collect()}
    ok = pdf.dropna(subset=["card_id", "transaction_dt"]).sort_values(["card_id", "transaction_dt", "row_id"])
    expected = {}
    for _, g in ok.groupby("card_id"):
        rows = list(g.itertuples())
        for prev, cur in zip(rows, rows[1:]):
            expected[cur.row_id] = (prev.row_id, (cur.transaction_dt - prev.transaction_dt).total_seconds() / 3600)
    assert hops.keys() == expected.keys()
    for k, (prev_id, hours) in expected.items():
        assert hops[k].prev_row_id == prev_id and math.isclose(hops[k].hours, hours)
    scores = S.member_scores(spark, small_dir)
    built = {r.card_id: r for r in P.build_profiles(hist, scores).collect()}
    sc = {r.member_id: r.score for r in scores.collect()}
    gen = pdf[(pdf.status == "GENUINE") & pdf.card_id.notna() & pdf.amount.notna() & pdf.transaction_dt.notna()]
    for card, g in gen.groupby("card_id"):
        newest = g.sort_values(["transaction_dt", "row_id"]).iloc[-1]
        b = built[card]
        assert b.last_transaction_dt == newest.transaction_dt and b.member_id == newest.member_id
        want_score = sc.get(newest.member_id)
        assert (b.score is None and (want_score is None or want_score != want_score)) or b.score == want_score
    assert len(built) == gen.card_id.nunique()
