"""Language of web texts from several kinds of evidence, fused by Bayes' rule.

* the text: likelihood of its letter triples in each language;
* the language that the markup declares, and the suffix of the address: how
  often texts of each language come with that declaration or suffix;
* the host: the languages its other pages are in, smoothed by those of its
  suffix, which are smoothed by the whole corpus.

All tables are counted over the whole corpus by grouped aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.batches import text_slices
from cardsentry.llm.storage import stored
from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)

# Hash range of letter triples.
GRAMS = 1 << 15
# Triples next to each other overlap, so a text counts as at most this many independent ones.
INDEPENDENT = 60.0
# Triples that the whole corpus counts for in the letter statistics of each language.
CORPUS_TRIPLES = 2000.0
# Rows that a parent's shares count for in the smoothed shares of a suffix or host.
PARENT_ROWS = 20.0

# Letters in lower case; everything that is no letter becomes one blank.
LETTER = np.full(256, 32, dtype=np.int64)
for _b in range(256):
    if _b >= 128 or chr(_b).isalpha():
        LETTER[_b] = ord(chr(_b).lower()) if _b < 128 else _b


def letter_triples(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hashed triple for every three neighbouring bytes with a letter in the middle."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    x = LETTER[np.frombuffer(b" " + b"  ".join(parts) + b"  ", dtype=np.uint8)]
    sizes = np.array([len(p) + 2 for p in parts])
    middle = np.flatnonzero(x[1:-1] != 32) + 1
    code = (x[middle - 1] * 40503 + x[middle] * 9973 + x[middle + 1] * 613) % GRAMS
    return np.searchsorted(np.cumsum(sizes), middle - 1, side="right"), code


def _count(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {name: i for i, name in enumerate(languages)}
        total = np.zeros(len(languages) * GRAMS, np.int64)
        for tags, texts in text_slices(batches):
            owner, code = letter_triples(texts)
            total += np.bincount(np.array([index[t] for t in tags])[owner] * GRAMS + code, minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.record_batch({"cell": pa.array(some), "n": pa.array(total[some])})

    return run


# Two-letter language codes of ISO 639-1.
CODES = """
aa ab ae af ak am an ar as av ay az ba be bg bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz ee el en eo es et eu
fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik io is it iu ja jv ka kg ki kj kk kl km kn
ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv mg mh mi mk ml mn mr ms mt my na nb nd ne ng nl nn no nr nv ny oc oj om or os
pa pi pl ps pt qu rm rn ro ru rw sa sc sd se sg si sk sl sm sn so sq sr ss st su sv sw ta te tg th ti tk tl tn to tr ts tt tw
ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu
""".split()


def letter_statistics(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log chance of every triple in each language, and its mean over the language's own triples.

    A language with few texts leans on the whole corpus, one with many on itself.
    """
    corpus = counts.sum(0) + 0.5
    size = counts.sum(1, keepdims=True)
    table = np.log((counts + CORPUS_TRIPLES * corpus / corpus.sum()) / (size + CORPUS_TRIPLES))
    return table, (counts * table).sum(1) / np.maximum(size[:, 0], 1.0)


def _likelihoods(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, usual = shared.value
        for rows, texts in text_slices(batches, names=("id", "declared", "suffix", "host")):
            owner, code = letter_triples(texts)
            n = np.bincount(owner, minlength=len(texts))
            mean = np.stack([np.bincount(owner, row[code], len(texts)) for row in table], axis=1) / np.maximum(n, 1)[:, None]
            like = mean * np.minimum(n, INDEPENDENT)[:, None]
            names, kinds = ("id", "declared", "suffix", "host"), (pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.record_batch({
                **{k: pa.array([r[i] for r in rows], kinds[i]) for i, k in enumerate(names)},
                "letters": pa.array(n), "fit": pa.array((mean - usual).max(1), mask=n == 0),
                "text": pa.array(like.tolist(), pa.list_(pa.float64())),
            })

    return run


def _add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _total(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda s, x: s + x)


def identify_language(
    docs: DataFrame, text: Column, declared: Column, suffix: Column, host: Column,
    id_col: str = "doc_id",
) -> DataFrame:
    """Most likely language of every row: ``id_col``, language, confidence, letters, fit.

    ``declared`` is the language that the markup or catalogue names; only its
    part before a hyphen or underscore counts, in lower case, and only if it is a registered
    two-letter code: pages can declare any word.  The languages are all such codes
    that any row declares, however rare, and texts that declare them are what the letter statistics
    are counted on.  Null evidence says nothing.  Rows without letters have a null
    language and confidence 0; so has every row if nothing is declared anywhere.

    ``confidence`` compares the known languages with each other only.  ``fit`` tells
    whether the text is in any of them: its mean log likelihood per letter triple
    less what is usual in a language's own texts, for the language where that is
    highest.  It is near 0 for ordinary texts and null without letters.
    """
    spark = docs.sparkSession
    tag = F.lower(F.regexp_extract(F.trim(declared.cast("string")), r"^([A-Za-z]{2,8})", 1))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.when(tag.isin(CODES), tag).alias("declared"),
        suffix.cast("string").alias("suffix"), host.cast("string").alias("host"), text.cast("string").alias("text"))
    # At most as many as there are registered codes.
    languages = sorted(r["declared"] for r in rows.where("declared is not null").select("declared").distinct().collect())
    if not languages:
        return rows.select(F.col("id").alias(id_col), F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"),
                           F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"\P{L}", "")).cast("long").alias("letters"),
                           F.lit(None).cast("double").alias("fit"))
    cells = rows.where(F.col("declared").isin(languages)).select("declared", "text").mapInArrow(
        _count(languages), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = np.zeros((len(languages), GRAMS))
    table = cells.toArrow()  # at most GRAMS numbers for each language
    np.add.at(counts.reshape(-1), table["cell"].to_numpy(), table["n"].to_numpy())
    shared = spark.sparkContext.broadcast(letter_statistics(counts))
    seen = stored(rows.mapInArrow(
        _likelihoods(shared), "id long, declared string, suffix string, host string, letters long, fit double, text array<double>"), "languages")

    names = F.array(*[F.lit(x) for x in languages])
    best = F.when(F.col("letters") > 0, F.array_position("text", F.array_max("text")).cast("int") - 1)
    seen = seen.withColumn("guess", best)
    size = len(languages)

    def shares(key: str | None) -> DataFrame:
        """Rows of each language by text alone, for every value of ``key``."""
        counted = [F.count_if(F.col("guess") == i).cast("double") for i in range(size)]
        keys = [key] if key else []
        return seen.where(" and ".join(["guess is not null", *[f"{k} is not null" for k in keys]])).groupBy(*keys).agg(F.array(*counted).alias("n"))

    whole = np.array((shares(None).first() or [[0.0] * size])[0]) + 1.0
    prior = F.array(*[F.lit(float(x)) for x in whole / whole.sum()])
    rows_of = F.array(*[F.lit(float(x)) for x in whole])

    def smoothed(n: Column, parent: Column) -> Column:
        return F.zip_with(n, parent, lambda x, p: (x + PARENT_ROWS * p) / (_total(n) + PARENT_ROWS))

    def given_language(n: Column) -> Column:
        """Log chance of this value in each language, apart from a constant."""
        return F.transform(F.zip_with(n, rows_of, lambda x, r: (x + 0.5) / (r + 1.0)), lambda x: F.log(x))

    by_suffix = stored(shares("suffix").select("suffix", F.col("n").alias("suffix_n"), smoothed(F.col("n"), prior).alias("suffix_share")), "suffixes")
    by_tag = shares("declared").select("declared", given_language(F.col("n")).alias("declared_log"))
    by_host = shares("host").withColumnRenamed("n", "host_n")
    none = F.array(*[F.lit(0.0)] * size)
    fused = (
        seen.join(by_suffix, "suffix", "left").join(by_tag, "declared", "left").join(by_host, "host", "left")
        .withColumn("share", smoothed(F.coalesce("host_n", none), F.coalesce("suffix_share", prior)))
        .withColumn("log", _add(_add(F.col("text"), F.transform("share", lambda x: F.log(x))), _add(
            F.coalesce("declared_log", none), F.coalesce(given_language(F.col("suffix_n")), none))))
        .withColumn("top", F.array_max("log"))
    )
    return fused.select(
        F.col("id").alias(id_col),
        F.when(F.col("letters") > 0, names[F.array_position("log", F.col("top")).cast("int") - 1]).alias("language"),
        F.when(F.col("letters") > 0, 1 / _total(F.transform("log", lambda x: F.exp(x - F.col("top"))))).otherwise(0.0).alias("confidence"),
        "letters", "fit")
