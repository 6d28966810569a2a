"""Importance resampling against a plain computation, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.llm.importance import Features, border, importance_resample


def runs(text, longest):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def plain_draw(docs, target, percent, longest, buckets):
    s, t = (Counter(zlib.crc32(f) % buckets for text in texts for f in runs(text, longest)[0]) for texts in ([x for _, x in docs], target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)}
    out, fit = {}, []
    for i, text in docs:
        found, n = runs(text, longest)
        weight = sum(gain[zlib.crc32(f) % buckets] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out[i] = [len(found), weight, score, None]
        fit += [(-score, i)] if n >= 20 else []
    for rank, (_, i) in enumerate(sorted(fit)[: percent * len(fit) // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_a_plain_one(spark, longest):
    rng = np.random.default_rng(1)
    docs = [(i, " ".join(rng.choice(["Über", "b1", "C-d", "e", "f\x7fg", "日本"], rng.integers(0, 60)))) for i in range(400)]
    docs += [(900, None), (901, ""), (902, "long " * 50_000)]
    target = ["über b1 e e", None, "日本 g"]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, lack string, rank int")
    got = importance_resample(table, spark.createDataFrame([(t,) for t in target], "text string"), 10, features=Features(longest, 500))
    assert {r.doc_id: [*r[1:]] for r in got.collect()} == plain_draw(docs, target, 10, longest, 500)


def test_border_is_the_kth_row(spark):
    rng = np.random.default_rng(2)
    rows = [(int(s), i) for i, s in enumerate(rng.integers(0, 40, 500))]
    table = spark.createDataFrame(rows + [(20, 7)] * 100, "score long, doc_id long").checkpoint()
    order = sorted(rows + [(20, 7)] * 100, key=lambda r: (-r[0], r[1]))
    for k in (1, 2, 299, 350, 600):
        assert border(table, k) == order[k - 1]


def test_missing_and_repeated_ids(spark):
    text = "a " * 30
    docs = spark.createDataFrame([(None, text), *[(1, text)] * 10], "doc_id long, text string")
    got = importance_resample(docs, docs.limit(0), 50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4, 5] and len(got) == 11
    assert [r.score for r in got if r.doc_id is None] == [None]
    assert importance_resample(docs.limit(0), docs).agg(F.count("*")).first()[0] == 0
