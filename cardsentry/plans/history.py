"""Queries over the history CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.jobs import loads
from cardsentry.operators import history as H
from cardsentry.plans.inputs import history, session
from cardsentry.session import new_work_dir
from cardsentry.sinks.tables import read_table, replace_table
from cardsentry.sources import tables as S


def history_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven text fields of every accepted history line."""
    session(spark)
    return H.parse_history(S.history_lines(spark, data_dir))


def filter_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history line that is not a header, wherever headers occur."""
    session(spark)
    return H.drop_header_lines(S.history_lines(spark, data_dir)).select("file_name", "line_no", "line")


def history_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense row ids of accepted lines in (file_name, line_no) order."""
    session(spark)
    return H.number_history(H.parse_history(S.history_lines(spark, data_dir))).select(
        "file_name", "line_no", "row_id"
    )


def history_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank and short history lines, as set aside in their own table with their field count."""
    session(spark)
    root = new_work_dir(spark, "history-aside")
    replace_table(H.quarantine_history(S.history_lines(spark, data_dir)), root)
    return read_table(spark, root)


def history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger after loading the typed, numbered history rows; bad lines are set aside."""
    session(spark)
    root = new_work_dir(spark, "history")
    loads.load_history(S.history_lines(spark, data_dir), f"{root}/ledger", f"{root}/aside")
    return read_table(spark, f"{root}/ledger")


def history_label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: genuine and fraud label counts, fraud share and activity span."""
    session(spark)
    return H.label_stats(history(spark, data_dir))


def history_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """History transactions exported more than once (identical in all seven fields)."""
    session(spark)
    numbered = H.number_history(H.parse_history(S.history_lines(spark, data_dir)))
    return H.duplicate_exports(numbered)


def card_member_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards seen with more than one member id across history and live transactions."""
    from cardsentry.plans.inputs import typed

    session(spark)
    pairs = history(spark, data_dir).select("card_id", "member_id").unionByName(
        typed(spark, data_dir).select("card_id", "member_id")
    ).where(F.col("card_id").isNotNull() & F.col("member_id").isNotNull()).distinct()
    g = pairs.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_members"), F.sort_array(F.collect_list("member_id")).alias("member_ids")
    )
    return g.where(F.col("n_members") > 1)


def fraud_label_model(spark: SparkSession, data_dir: str, holdout_mod: int = 5) -> DataFrame:
    """Fraud probability for held-out history rows from a model trained on the others.

    Rows whose row_id is a multiple of ``holdout_mod`` are held out; the model
    and its metadata are stored below the session's checkpoint root.
    """
    from cardsentry.operators import model as ML
    from cardsentry.plans.inputs import coordinates

    session(spark)
    rows = ML.labelled_rows(history(spark, data_dir))
    feats = ML.point_in_time_features(rows, S.member_scores(spark, data_dir), coordinates(spark, data_dir))
    feats = feats.checkpoint(eager=True)
    held = (F.col("row_id") % holdout_mod) == 0
    training = feats.where(~held)
    model = ML.train(training)
    ML.save_model(model, new_work_dir(spark, "fraud-model"), training)
    return ML.predict(model, feats.where(held))


# DuckDB SQL stating the header filter, over the raw table registered as a view.
HISTORY_WITHOUT_HEADERS_SQL = """
SELECT file_name, line_no, line FROM history_lines
WHERE split_part(regexp_replace(line, '\\s+$', ''), ',', 1) <> 'card_id'
"""
