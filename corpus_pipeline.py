"""Prepare a training corpus: the stages that turn raw documents into packed sequences.

Every stage is a function of (spark, docs, data_dir) and returns a DataFrame.
``run`` writes each stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.jaccard_join import drop_near_copies
from cardsentry.llm.language import identify_language
from cardsentry.llm.line_templates import drop_recurring_lines
from cardsentry.llm.queries import mixed_documents, packed_pieces
from cardsentry.llm.storage import stored
from cardsentry.sources.tables import read_table

# Documents whose language is less certain than this are rejected.
MIN_CONFIDENCE = 0.5
# Texts this much less likely per letter triple (natural logarithm) than a language's own texts are in no known language.
MIN_FIT = -5.0


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a known language and name it in ``lang``; texts without letters go."""
    found = identify_language(docs, text=F.col("text"), declared=F.col("lang"), suffix=F.lit(None), host=F.col("source"))
    kept = found.where((F.col("confidence") >= MIN_CONFIDENCE) & (F.col("fit") >= MIN_FIT)) \
        .groupBy("doc_id").agg(F.max_by("language", "confidence").alias("language"))
    return docs.join(kept, docs["doc_id"] == kept["doc_id"]).select(
        *[kept["language"].alias(c) if c == "lang" else docs[f"`{c}`"] for c in docs.columns])


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that recur across documents; documents made of such lines alone go."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    left = drop_recurring_lines(docs.select("doc_id", "text", F.struct(*rest).alias("rest")))
    cut = F.col("dropped_lines") > 0
    left = left.where(~cut | F.col("text").rlike(r"\S"))
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"),
           "n_chars": F.when(cut, F.length("text").cast("long")).otherwise(F.col("rest.n_chars"))}
    return left.select(*[new[c].alias(c) if c in new else F.col("rest").getField(c).alias(c) for c in docs.columns])


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents by the corpus mix, each at most once."""
    return mixed_documents(docs, epochs=1, report=False)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all token pieces in fixed-length sequences."""
    return packed_pieces(docs)


STAGES = [
    ("language", known_language),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
