"""Text likelihoods against plain computations, on small made-up rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.llm import likelihood
from cardsentry.llm.context_tree import DEPTH, log_gamma
from cardsentry.llm.likelihood import text_likelihoods


class PlainTree:
    """Context-tree weighting by its definition: one decision at a time, evidence by recursion."""

    def __init__(self, texts):
        self.counts = defaultdict(lambda: [0, 0])
        self.longer = defaultdict(set)
        for text in texts:
            self.visit(text, count=1)

    def visit(self, text, count):
        chance, full = 0.0, b"\n" * DEPTH + text + b"\n"
        for i in range(DEPTH, len(full)):
            path = ""
            for bit in f"{full[i]:08b}":
                contexts = [full[i - d : i] for d in range(DEPTH + 1)]
                if not count:
                    chance += math.log10(self.chance(contexts, path, int(bit)))
                for short, context in zip(contexts, contexts[1:]):
                    self.longer[short, path].add(context)
                for context in contexts:
                    self.counts[context, path][int(bit)] += count
                path += bit
        return chance

    def estimate(self, context, path):
        a, b = self.counts.get((context, path), (0, 0))
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def evidence(self, context, path):
        own = self.estimate(context, path)
        if len(context) == DEPTH:
            return own
        return np.logaddexp(own, sum(self.evidence(c, path) for c in self.longer.get((context, path), ()))) - math.log(2)

    def chance(self, contexts, path, bit):
        mixed = None
        for context in reversed(contexts):
            a = self.counts.get((context, path), (0, 0))
            own = (a[bit] + 0.5) / (sum(a) + 1)
            weight = 1.0 if mixed is None else math.exp(self.estimate(context, path) - math.log(2) - self.evidence(context, path))
            mixed = own if mixed is None else weight * own + (1 - weight) * mixed
        return mixed


@pytest.mark.parametrize("block", [likelihood.BLOCK, 10])
def test_scores_equal_plain_models(spark, monkeypatch, block):
    monkeypatch.setattr(likelihood, "BLOCK", block)
    monkeypatch.setattr(likelihood, "HELD_RUNS", 10)
    texts = ["The cat\tsat  on the mat", "the CAT ran", "É\x0bx the", None, "", "  ", "a dog ran", "the cat ran on", "zz\x1fzz"]
    rows = [(i, t, i % 3 != 1 if i else None, "x") for i, t in enumerate(texts)] + [(None, "the mat", True, "x"), (7, "the mat", True, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, use boolean, block string").repartition(3)
    plain = [b" ".join((t or "").encode().lower().split()) for _, t, _, _ in rows]
    seen = [p for p, r in zip(plain, rows) if r[2]]
    counts = Counter(w for p in seen for w in (*p.split(), b"\n"))
    room = counts.total() + 0.1 * (len(counts) + 1)
    tree = PlainTree(seen)
    want = []
    for p, (i, _, use, _) in zip(plain, rows):
        tokens = [*p.split(), b"\n"]
        base = sum(math.log10((counts[w] + 0.1) / room) for w in tokens)
        want.append((str(i), bool(use), len(tokens), sum(counts[w] > 0 for w in tokens), counts.total(), pytest.approx(base), pytest.approx(tree.visit(p, 0))))
    got = text_likelihoods(docs, F.col("use")).collect()
    got = [(str(r.doc_id), r.learn, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got]
    assert sorted(got) == sorted(want, key=lambda r: (*r[:5], r[5].expected))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in text_likelihoods(docs, F.lit(False)).collect()}
    assert got[1].n_known == 0 and got[1].base_score == pytest.approx(0)
    assert got[2].score == pytest.approx(8 * math.log10(0.5))
    assert text_likelihoods(docs.limit(0), F.lit(True)).count() == 0


def test_log_gamma():
    x = np.array([0.5, 1, 1.5, 7, 1e6])
    assert log_gamma(x) == pytest.approx([math.lgamma(v) for v in x], abs=1e-10)
