"""The training-data operators applied to whole tables of a folder.

Each function takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.alignment import align_tokenizers
from cardsentry.llm.exact_copies import exact_copies
from cardsentry.llm.importance import importance_resample
from cardsentry.llm.jaccard_join import similar_documents
from cardsentry.llm.language import identify_language
from cardsentry.llm.likelihood import text_likelihoods
from cardsentry.llm.line_templates import recurring_lines
from cardsentry.llm.mixing import mix_sources
from cardsentry.llm.packing import pack
from cardsentry.llm.quality import quality_scores
from cardsentry.llm.tokens import token_pieces
from cardsentry.llm.toxicity import toxicity_scores
from cardsentry.llm.vector_search import top_products
from cardsentry.sources.tables import read_table

# File of the tokenizer whose tokens fill the packed sequences, within TOKENIZER_DIR.
TOKENIZER = "word_bpe_49k.json"

# Files of the two tokenizers that are aligned, within TOKENIZER_DIR.
ALIGNED = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Weights of the corpus mix: collections in equal parts, English a little less than it has.
MIX_WEIGHTS = {"lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
COLLECTIONS = 4


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents as token pieces, each with its place in a 4096-token sequence and a CRC-32 of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = token_pieces(docs, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces)


def mixed_documents(docs: DataFrame, epochs: int, report: bool = True) -> DataFrame:
    """Documents selected by weights on collection, language and source; ``report`` adds epoch and tokens."""
    levels = {"collection": F.pmod(F.crc32(F.col("source").cast("binary")), F.lit(COLLECTIONS)), "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, levels, MIX_WEIGHTS, epochs=epochs, report=report)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 4096-token sequences as possible."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line numbers of each document that hold a template found across documents."""
    return recurring_lines(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest product for every fiftieth embedding, on a grid of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("x"))
    usable = ~F.exists("x", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    grid = F.when(usable, F.transform("x", lambda x: F.floor(x * 256)))
    return top_products(vectors.select("vec_id", grid.alias("vector")), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents chosen to meet the corpus mix, with the epoch that each is used in."""
    return mixed_documents(read_table(spark, data_dir, "documents"), epochs=4).select("doc_id", "lang", "source", "epoch", "tokens")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row of each group of equal texts stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, from its text, markup, address and host."""
    pages = read_table(spark, data_dir, "pages")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)", 1))
    body = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style|nav|footer)\b.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*>", " ")
    return identify_language(
        pages, text=body, declared=F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([A-Za-z]+)", 1),
        suffix=F.regexp_extract(host, r"\.([a-z]+)$", 1), host=host, id_col="page_id")


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy class and number of similar documents of every document."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents whose words are most like the benchmark's, drawn with noise."""
    return importance_resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = text_likelihoods(read_table(spark, data_dir, "documents"), learn=~held_out)
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    paths = (os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in ALIGNED)
    return align_tokenizers(read_table(spark, data_dir, "documents"), *paths)
