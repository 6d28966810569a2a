"""Training-data operators against plain computations, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.llm import jaccard_join, queries
from cardsentry.llm.components import connected_components
from cardsentry.llm.exact_copies import exact_copies
from cardsentry.llm.jaccard_join import drop_near_copies, similar_documents
from cardsentry.llm.language import identify_language
from cardsentry.llm.line_templates import drop_recurring_lines
from cardsentry.llm.mixing import mix_sources, unused_budgets
from cardsentry.llm.packing import pack, plan_sequences
from cardsentry.llm.preferences import preference_pairs
from cardsentry.llm.toxicity import spell
from cardsentry.llm.vector_search import top_products
from cardsentry.llm.words import split_words
from corpus_pipeline import known_language

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string"


def made_up_docs(spark):
    """Invented texts with nulls, blanks, copies, ties and a column that operators also use as a name."""
    base = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    long = " ".join(f"word{i}" for i in range(30000))
    texts = [None, "", " \t", base, base.replace(" ", "\n"), base + " sixteen", "Ünïcode ß", long, "a", "other words entirely here now"]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i != 5 else None, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS), texts


def test_words_match_a_regular_expression():
    texts = ["The cat, the CAT.", None, "", "é1 x-y"]
    found = split_words(texts)
    words = [w for t in texts for w in re.findall(r"[^\W_]+", (t or "").lower())]
    assert len(found.hashes) == len(words)
    assert len(set(found.hashes.tolist())) == len(set(words))


def test_exact_copies(spark):
    docs, texts = made_up_docs(spark)
    rows = {r.doc_id: r for r in exact_copies(docs).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    assert len(rows) == len(texts)
    for i, t in enumerate(plain):
        assert rows[i].keep_id == plain.index(t)
        assert rows[i].group_size == plain.count(t)
        assert rows[i].kept == (plain.index(t) == i)
        assert rows[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()


def test_similar_documents_equal_all_pairs(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    words = [re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) for _, t in rows]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    links = dict.fromkeys([i for i, _ in rows], 0)
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and min(len(a), len(b)) >= 0.8 * max(len(a), len(b)) and len(a & b) >= 0.8 * len(a | b):
                links[rows[i][0]] += 1
                links[rows[j][0]] += 1
    assert {r.doc_id: r.links for r in similar_documents(docs).collect()} == links


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    # Made-up variants of one text: some words changed, others cut off, so that sizes and similarities differ.
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    rng, base = np.random.default_rng(6), [f"w{i}" for i in range(200)]
    texts = []
    for i in range(90):
        words = list(base)
        for at in rng.integers(0, 200, i % 5):
            words[at] = f"new{i}x{at}"
        texts.append(" ".join(words[: 200 - int(rng.integers(0, 70))]))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [[j for j, b in enumerate(sets) if len(a & b) >= 0.8 * len(a | b)] for a in sets]
    group = list(range(len(sets)))
    for _ in sets:
        group = [min(group[j] for j in near) for near in links]
    rows = [*enumerate(texts), (None, texts[0])]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.links) for r in got} == {i: (group[i], len(near) - 1) for i, near in enumerate(links)}


def test_near_copies_keep_one(spark):
    docs, _ = made_up_docs(spark)
    kept = sorted(r.doc_id for r in drop_near_copies(docs).collect())
    assert kept == [0, 1, 2, 3, 6, 7, 8, 9]


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (40, 40)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(21), 0), 30: 30, 31: 30, 40: 40}


def test_recurring_lines_stay_in_the_first_document(spark):
    # The shared line is made up; its number is the variable field.
    rows = [(i, f"only text {chr(97 + i)} of its own\nvisit our page {i} for more") for i in range(6)] + [(6, None), (7, "")]
    got = {r.doc_id: (r.text, r.dropped_lines) for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == (rows[0][1], 0)
    assert all(got[i] == (rows[i][1].split("\n")[0], 1) for i in range(1, 6))
    assert got[6] == (None, 0) and got[7] == ("", 0)


def test_long_lines_recur_from_two_documents_on(spark):
    # Made-up texts: 0 and 1 share one line, 2 and 3 are near copies.
    own = [" ".join(f"{w}{x}" for w in "abcdefghijklmnopqrst") for x in "xyz"]
    rows = [(0, f"{own[0]}\nread all about it here in 2020"), (1, f"{own[1]}\nread all about it here in 2020\nthe end"),
            (2, f"{own[2]}\nfirst ending"), (3, f"{own[2]}\nsecond ending"), (4, f"{own[0][::-1]}\nread all about it here in 2021\nthe end")]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(rows) | {1: f"{own[1]}\nthe end"}


def test_rows_of_numbers_recur_by_their_exact_text(spark):
    # Made-up number tables, plain and with separators; the row "0 0 0" is the same in all.
    rows = [(i, f"{i} {i * i} 7\n| {i} | {i + 1} |\n" + " ".join(str(i + j) for j in range(14)) + "\n0 0 0") for i in range(6)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: t if i == 0 else t.removesuffix("\n0 0 0") for i, t in rows}


def test_plan_places_every_piece():
    rng = np.random.default_rng(3)
    lengths, counts = np.unique(rng.integers(1, 101, 5000), return_counts=True)
    used = np.zeros(len(lengths), int)
    plan = plan_sequences(lengths, counts, 100)
    for times, config in plan:
        assert sum(lengths[i] for i in config) <= 100
        np.add.at(used, list(config), times)
    assert (used == counts).all()
    assert sum(t for t, _ in plan) <= 1.01 * (lengths * counts).sum() / 100 + 1


def test_plan_uses_sequences_with_a_gap():
    plan = plan_sequences(np.array([900, 1100, 2000]), np.array([1200, 1200, 1200]), 4096)
    assert sum(times for times, _ in plan) == 1200


def test_packed_documents_decode_to_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    docs, texts = made_up_docs(spark)
    rows = sorted(queries.packed_pieces(docs).collect(), key=lambda r: (r.doc_id, r.piece))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    want = []
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        for n, at in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[at : at + 4096], "<u4")
            want.append((i, n, at, len(part), zlib.crc32(part.tobytes())))
    assert [(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows] == want
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
    assert pack(spark.createDataFrame([], "length long, x string")).count() == 0


def test_top_products_equal_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 10, (300, 6)) * rng.integers(1, 5, (300, 1))
    vectors[100:150] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None, 2, 3, 4, 5]), (902, [])]
    got: dict[int, list] = {}
    table = top_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 10 == 0)
    for r in sorted(table.collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    scores = vectors @ vectors.T
    for q in range(0, 300, 10):
        order = [i for i in np.lexsort((np.arange(300), -scores[q])) if i != q][:5]
        assert got[q] == [(i, scores[q, i]) for i in order]
    assert len(got) == 30


def test_mix_meets_weights_and_repeats_scarce_groups(spark):
    rows = [(i, "w " * 10, "en" if i < 800 else "fr" if i < 1000 else None) for i in range(1010)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = mix_sources(docs, {"lang": F.col("lang")}, {"lang": {"en": 1.0, "fr": 1.0}}, share=0.6, epochs=2)
    tokens = {r.lang: r.n for r in got.groupBy("lang").agg(F.sum("tokens").alias("n")).collect()}
    # Null has 200 tokens of room in two epochs; the other two share the rest equally.
    assert tokens[None] == 200
    assert abs(tokens["en"] - 2930) <= 10 and abs(tokens["fr"] - 2930) <= 10
    assert got.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2


def test_mix_ends_closest_to_the_budget(spark):
    # Each group has one text of 10 words and a budget of 8 (a) or 3 (b).
    docs = spark.createDataFrame([(1, "w " * 10, "a"), (2, "w " * 10, "b")], "doc_id long, text string, lang string")
    args = docs, {"lang": F.col("lang")}, {"lang": {"a": 8.0, "b": 3.0}}, 0.55
    assert [r.doc_id for r in mix_sources(*args).collect()] == [1]
    left = {r.lang: (round(r.budget, 6), round(r.unused, 6)) for r in unused_budgets(*args).collect()}
    assert left == {"=a": (8.0, -2.0), "=b": (3.0, 3.0)}


def test_preferences_share_their_prompt(spark):
    # Invented chat turns.
    turns = "conv_id long, turn long, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (1, 1, "assistant", "good"), (2, 0, "user", None)], turns)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (1, 2, "user", "why"), (2, 0, "user", ""), (3, 0, "user", "x")], turns)
    got = {r.conv_id: r for r in preference_pairs(chosen, rejected).collect()}
    assert set(got) == {1, 2}
    assert got[1].prompt == "<|user|>\nhi\n<|end|>\n" and got[1].prompt_turns == 1
    assert [tuple(s) for s in got[1].chosen] == [("<|assistant|>\ngood\n<|end|>\n", True)]
    assert [s.train for s in got[1].rejected] == [True, False]
    assert got[2].chosen == [] and got[2].rejected == []


def test_language_of_odd_rows(spark):
    rows = [(i, "der die und das ist nicht" if i % 2 else "the cat and this house", "de" if i % 2 else "en-GB") for i in range(60)]
    rows += [(100, None, "en"), (101, "123", "de"), (102, "und das ist nicht die", None), (103, "the house and the cat", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    none = F.lit(None).cast("string")
    got = {r.doc_id: r for r in identify_language(docs, F.col("text"), F.col("lang"), none, none).collect()}
    assert all(got[i].language == ("de" if i % 2 else "en") for i in range(60))
    assert got[100].language is None and got[101].confidence == 0.0 and got[102].language == "de"
    assert identify_language(docs.limit(0), F.col("text"), F.col("lang"), none, none).count() == 0


def test_rare_languages_are_identified(spark):
    # Invented texts: two languages are declared by a few rows only.
    texts = {"en": "the cat and this house with the other", "de": "der die und das ist nicht auch", "es": "el perro que los una para con"}
    rows = [(i, texts["en"], "en") for i in range(60)] + [(60 + i, texts["de"], "de") for i in range(3)] + [(70, texts["es"], "es")]
    rows += [(80, "und das ist auch nicht der", None), (81, "para los que con el perro", None), (82, "this house and the other cat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    none = F.lit(None).cast("string")
    got = {r.doc_id: r.language for r in identify_language(docs, F.col("text"), F.col("lang"), none, none).collect()}
    assert got == {i: lang for i, _, lang in rows[:64]} | {80: "de", 81: "es", 82: "en"}


def test_corpus_names_the_language_and_rejects_unknown_ones(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    german = docs.where("lang = 'de'").agg(F.min("doc_id")).first()[0]
    docs = docs.withColumn("lang", F.when(F.col("doc_id") == german, "en").otherwise(F.col("lang")))
    # Made up for the test: random letters, and Russian, which no row declares.
    odd = ["".join(np.random.default_rng(4).choice(list("abcdefghijklmnopqrstuvwxyz    "), 900)), "Все люди рождаются свободными и равными. " * 5]
    more = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    got = {r.doc_id: r.lang for r in known_language(spark, docs.unionByName(more, allowMissingColumns=True), tiny_dir).collect()}
    assert got[german] == "de"
    assert len(got) == docs.count() and min(got) >= 0


def test_letters_written_apart_are_joined():
    plain, apart, dotted = (spell([t]) for t in ("so idiot", "so i d i o t", "so i.d.i.o.t"))
    cut = [w.letters[w.start[-1] : w.end[-1]].tolist() for w in (plain, apart, dotted)]
    assert cut[0] == cut[1] == cut[2]


@pytest.mark.parametrize(("query", "label", "least"), [(queries.document_quality, "quality", 0.85), (queries.document_toxicity, "toxic", 0.85)])
def test_held_out_accuracy(spark, data_root, query, label, least):
    folder = os.path.join(data_root, "sf0.1")
    found = query(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    rank = found.score.rank().to_numpy()
    good = found[label].to_numpy() == 1
    auc = (rank[good].mean() - (good.sum() + 1) / 2) / (~good).sum()
    assert auc >= least


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    from cardsentry.llm.quality import quality_scores
    from cardsentry.llm.toxicity import toxicity_scores

    for table in (exact_copies(docs), similar_documents(docs), drop_recurring_lines(docs), queries.packed_pieces(docs),
                  queries.mixed_documents(docs, 2), quality_scores(docs, labels), toxicity_scores(docs, labels)):
        assert table.count() == 0
