"""Alignment of two tokenizers against a plain computation, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsentry.llm import alignment

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    None, "", " ", "Hello, tokenized world!", " two  blanks ", "tab\t next\n\nline \r\nx", "Straße 日本語 \U0001f600 é", "<|endoftext|> <s> </s>",
    "a▁b", "x" * 3000, "the the the", "\0 nul", "ends\n", "a b 　c", "unbelievable antidisestablishmentarianism " * 200,
]


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.TwoTokenizers(*PATHS)


def plain_tokens(both, text):
    """Ids and bytes of each tokenizer's tokens of a blank and the text, without splitting it."""
    a = both.a.encode(f" {text}", add_special_tokens=False).ids
    b = both.b.encode(text)
    sides = [[(i, spelling[i]) for i in ids] for ids, spelling in ((a, both.a_spelling), (b, both.b_spelling))]
    same = all(b"".join(s for _, s in side) == f" {text}".encode() for side in sides)
    return sides if text and same else ([], [])


def spans(side):
    at, out = 0, []
    for i, s in side:
        out.append((i, at, at + len(s)))
        at += len(s)
    return out


def plain_alignment(both, texts):
    docs, held = [], Counter()
    for text in texts:
        a, b = map(spans, plain_tokens(both, text or ""))
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = []
        for lo, hi in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(t[0]) for t in side if lo < t[2] <= hi) for side in (a, b)))
        docs.append((len(a), len(b), len(ends), links, groups))
        held.update(set(links))
    top: dict[int, int] = {}
    for (x, _), n in held.items():
        top[x] = max(top.get(x, 0), n)
    return [(n_a, n_b, n, len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
             sum(held[p] == top[p[0]] for p in links), sum(held[p] for p in links)) for n_a, n_b, n, links, groups in docs]


@pytest.mark.parametrize(("size", "stretch"), [(alignment.SLICE, alignment.STRETCH), (20, 3)])
def test_alignment_equals_a_plain_one(spark, tokenizers, monkeypatch, size, stretch):
    monkeypatch.setattr(alignment, "SLICE", size)
    monkeypatch.setattr(alignment, "STRETCH", stretch)
    monkeypatch.setattr(alignment, "REMEMBERED", 5)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, place string").repartition(2)
    got = {r.doc_id: (*r[1:5], r.groups_sha256, r.n_best, r.count_sum) for r in alignment.align_tokenizers(docs, *PATHS).collect()}
    assert [got[i] for i in range(len(TEXTS))] == plain_alignment(tokenizers, TEXTS)
    assert alignment.align_tokenizers(docs.limit(0), *PATHS).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aeinst.,'1é一▁ \n\t\r 　\x1c\0"), max_size=30) | st.text(max_size=12), min_size=1, max_size=4))
def test_words_have_the_tokens_of_whole_texts(tokenizers, texts):
    for text, places in zip(texts, tokenizers.places(texts)):
        got = tuple(side.tokens(places)[0].tolist() for side in tokenizers.sides)
        assert got == tuple([i for i, _ in side] for side in plain_tokens(tokenizers, text))
