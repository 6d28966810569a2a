"""Raw export files read back as numbered line tables."""

from __future__ import annotations

import os

from cardsentry.sources import files


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_history_lines_keep_order_and_carriage_returns(spark, scratch):
    # Made-up export lines for the test.
    body = "card_id,member_id,amount,postcode,pos_id,transaction_dt,status\n" + "".join(
        f"40000000000000{i:02d},1,{i},10001,500001,01-01-2023 00:00:{i:02d},GENUINE\r\n" for i in range(30)
    ) + "\n"
    _write(scratch + "/hist", "a_q1.csv", body)
    _write(scratch + "/hist", "a_q2.csv", "card_id,x\n1,2\n")
    got = files.history_lines_from_files(spark, scratch + "/hist").orderBy("file_name", "line_no").collect()
    a = [r for r in got if r.file_name == "a_q1.csv"]
    assert [r.line_no for r in a] == list(range(1, 33))
    assert a[1].line.endswith("GENUINE\r") and a[1].line.startswith("4000000000000000,")
    assert a[-1].line == ""
    assert [r.line for r in got if r.file_name == "a_q2.csv"] == ["card_id,x", "1,2"]


def test_numbering_across_splits(spark, scratch):
    lines = [f"line {i:06d}" for i in range(20000)]
    _write(scratch + "/big", "big.txt", "\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = files.read_lines(spark, scratch + "/big").select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.line) for r in got) == [(i + 1, l) for i, l in enumerate(lines)]


def test_profile_and_gazetteer_files(spark, scratch):
    # Made-up profile and postcode files for the test.
    _write(scratch + "/prof", "look_up_table_20240108.csv",
           "card_id,transaction_dt,score,postcode,UCL\n4000000000000001.0,2024-01-01T00:00:00.000Z,500,10001,1000.0\n")
    rows = files.lookup_rows_from_files(spark, scratch + "/prof").collect()
    assert len(rows) == 1 and rows[0].line_no == 2 and rows[0].ucl == "1000.0" and rows[0].member_id is None
    assert rows[0].loaded_at is not None
    _write(scratch + "/geo", "zips.csv", "00501,40.0,-74.0,x,y\n10002,n/a,-74.0,x,y\n")
    geo = files.gazetteer_rows_from_files(spark, scratch + "/geo").orderBy("line_no").collect()
    assert [(r.line_no, r.zip, r.lat) for r in geo] == [(0, "00501", "40.0"), (1, "10002", "n/a")]
