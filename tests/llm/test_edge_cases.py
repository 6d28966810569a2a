"""Odd columns, labels and declared languages in the training-data operators, on small made-up rows."""

from __future__ import annotations

import bisect

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardsentry.llm.language import identify_language
from cardsentry.llm.line_templates import drop_recurring_lines
from cardsentry.llm.mixing import mix_sources
from cardsentry.llm.packing import plan_sequences
from cardsentry.llm.quality import quality_scores
from cardsentry.llm.toxicity import toxicity_scores

# Names that the operators use for columns of their own.
CLASHING = ["left", "end", "whole", "epoch", "tokens", "_tokens", "_times", "_lines", "lines", "dropped_lines", "_language",
            "language", "rest", "id", "doc", "row", "leaf", "cluster", "a.b"]


def clashing_docs(spark):
    """Texts that share one line, with a column for every clashing name."""
    own = ["the cat and this house with the other", "a dog that was in the garden for years", "some more words of the english kind"]
    rows = [(i, f"{t} {i}\nread all about it here and now", "en", f"s{i % 2}", 1) for i, t in enumerate(own * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.select("*", *[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in CLASHING])


def kept_values(table, but=()):
    """Whether every clashing column still holds its own value."""
    names = [c for c in CLASHING if c not in but]
    return all(r[c] == f"{c}{r['doc_id']}" for r in table.collect() for c in names)


def test_mix_keeps_clashing_columns(spark):
    docs = clashing_docs(spark)
    got = mix_sources(docs, {"source": F.col("source")}, {}, share=1.0)
    assert got.count() == 9 and kept_values(got, ("epoch", "tokens"))
    assert sorted(got.columns) == sorted(docs.columns)
    assert {(r["epoch"], r["tokens"] > 9) for r in got.collect()} == {(0, True)}


def test_dropping_lines_keeps_clashing_columns(spark):
    docs = clashing_docs(spark)
    got = drop_recurring_lines(docs)
    assert got.count() == 9 and kept_values(got, ("dropped_lines",))
    assert sorted(got.columns) == sorted(docs.columns)
    assert {r["doc_id"]: r["dropped_lines"] for r in got.collect()} == {0: 0} | dict.fromkeys(range(1, 9), 1)


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_clashing_columns(spark, tiny_dir, stage):
    docs = clashing_docs(spark)
    got = stage(spark, docs, tiny_dir)
    assert got.columns == docs.columns and got.count() > 0 and kept_values(got)


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_of_an_empty_table(spark, tiny_dir, stage):
    assert stage(spark, clashing_docs(spark).limit(0), tiny_dir).count() == 0


@pytest.mark.parametrize(("score", "label"), [(quality_scores, "quality"), (toxicity_scores, "toxic")])
@pytest.mark.parametrize("texts", [("good words here", "bad stuff there"), ("", "..."), ("...", "bad stuff"), ("good words", None), ("same", "same")])
def test_scores_with_unusual_labels_and_wordless_texts(spark, score, label, texts):
    # Labels other than 0 and 1 say nothing.
    docs = spark.createDataFrame([(i, texts[i % 2]) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, -1 if i > 30 else None if i > 27 else i % 2) for i in range(40)], f"doc_id long, {label} int")
    got = score(docs, labels).collect()
    assert len(got) == 40 and all(0 <= r.score <= 1 for r in got)


def test_unregistered_languages_say_nothing(spark):
    rows = [(i, "the cat and this house", "en") for i in range(40)] + [(40 + i, "the house and the cat", f"zq{chr(97 + i)}") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    none = F.lit(None).cast("string")
    assert {r.language for r in identify_language(docs, F.col("text"), F.col("lang"), none, none).collect()} == {"en"}


def test_plan_is_no_longer_than_best_fit():
    lengths = [400, 1000, 1365, 1366, 2731]
    rooms: list[int] = []
    for length in sorted(lengths * 3000, reverse=True):
        at = bisect.bisect_left(rooms, length)
        bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else 4096) - length)
    plan = plan_sequences(np.array(lengths), np.full(5, 3000), 4096)
    assert sum(times for times, _ in plan) <= len(rooms)
