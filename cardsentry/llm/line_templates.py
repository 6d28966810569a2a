"""Drop lines whose template recurs across documents.

Every line is parsed through a tree of fixed depth: first its number of tokens,
then its leading tokens.  Tokens with a digit are variable fields and count as
equal.  Below a leaf the rest of the line is cut into four stretches; a
template is the leaf with all four, or, in a longer line, with any one of them
left open as a variable field.  A template needs a word outside its variable
fields: rows of numbers meet by their exact text only.  Lines of a few words and more also meet by their
exact text, where fewer documents are proof enough.  Lines meet by these keys
alone, so a busy leaf is counted by partial aggregates and never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.batches import text_slices
from cardsentry.llm.storage import stored
from cardsentry.llm.words import BASE, mix, split_words
from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)

# Leading tokens on the way to a leaf, and stretches of the line below it.
LEADING, STRETCHES = 3, 4
# A stretch may be open only in lines with at least this many tokens.
OPEN_FROM = 12
# Lines with at least this many tokens recur from two documents on if their text is the same.
EXACT_FROM = 5

# Every byte but ASCII white space belongs to a token.
TOKEN_BYTES = np.arange(256, dtype=np.uint8)
TOKEN_BYTES[[0, 9, 10, 11, 12, 13, 32]] = 0
# Bytes of letters.
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def line_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of ``lines``: line index and key, up to six rows for a line.

    Odd keys stand for the exact text of a line with ``EXACT_FROM`` tokens or more, even ones for templates.
    """
    found = split_words(lines, TOKEN_BYTES)
    count = np.bincount(found.doc, minlength=len(lines))
    some = np.flatnonzero(count)
    if not len(some):
        return some, np.zeros(0, np.uint64)
    digits = np.concatenate([[0], np.cumsum((found.raw >= 48) & (found.raw <= 57))])
    variable = digits[found.end] > digits[found.start]
    letters = np.concatenate([[0], np.cumsum(LETTERS[found.raw])])
    word = ~variable & (letters[found.end] > letters[found.start])
    tokens = np.where(variable, np.uint64(7), found.hashes)
    n, first = count[some], (np.cumsum(count) - count)[some]
    leaf = n.astype(np.uint64)
    for i in range(LEADING):
        has = n > i
        leaf[has] = mix(leaf[has] * np.uint64(BASE) + tokens[first[has] + i])
    place = np.arange(len(tokens)) - np.repeat(first, n)
    stretch = place * STRETCHES // np.repeat(n, n)
    shift = place.astype(np.uint64) * np.uint64(BASE)
    placed = mix(tokens + shift)
    sums = np.stack([np.add.reduceat(np.where(stretch == s, placed, np.uint64(0)), first) for s in range(STRETCHES)])
    whole = sums.sum(0, dtype=np.uint64)
    placed[variable] = mix(found.hashes[variable] + shift[variable])
    exact = mix(np.add.reduceat(placed, first) + n.astype(np.uint64))
    # Without variable fields the exact text says all that the template does.
    fields, same = np.add.reduceat(variable.astype(np.int64), first) > 0, n >= EXACT_FROM
    worded = np.add.reduceat(word.astype(np.int64), first) > 0
    template = worded & (fields | ~same)
    at, keys = [some[template], some[~worded & ~same]], [mix(leaf ^ mix(whole))[template], exact[~worded & ~same]]
    for s in range(STRETCHES):
        long = (n >= OPEN_FROM) & (np.add.reduceat((word & ((stretch != s) | (place < LEADING))).astype(np.int64), first) > 0)
        at.append(some[long])
        keys.append(mix(leaf[long] ^ mix(whole[long] - sums[s][long] + np.uint64(s + 1))))
    even = np.concatenate(keys) & ~np.uint64(1)
    return np.concatenate([*at, some[same]]), np.concatenate([even, exact[same] | np.uint64(1)])


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_slices(batches):
        split = [(t or "").split("\n") for t in texts]
        size = np.array([len(s) for s in split])
        line, keys = line_keys([x for s in split for x in s])
        owner = np.repeat(np.arange(len(texts)), size)[line]
        number = (np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size))[line]
        chars = np.array([len(x) + 1 for s in split for x in s])
        part = (chars / np.repeat(np.add.reduceat(chars, np.cumsum(size) - size), size))[line]
        order = np.lexsort((number, keys, owner))
        owner, keys, number, part = owner[order], keys[order], number[order], part[order]
        new = np.ones(len(keys), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1])
        yield pa.record_batch({
            "doc": pa.array(np.array(ids, dtype=np.int64)[owner]), "line": pa.array(number.astype(np.int32)),
            "template": pa.array(keys.view(np.int64)), "new": pa.array(new),
            "part": pa.array(part.astype(np.float32)),
        })


def recurring_lines(docs: DataFrame, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines to drop: one row per document with any, ``id_col`` and ``lines`` (0-based numbers).

    A template recurs when at least ``min_docs`` documents hold it, the exact text of
    a line with ``EXACT_FROM`` tokens or more when two do.  The document with the
    smallest id keeps its lines of that template, so no wording is lost.
    Between two documents that share half of their text or more, lines held by fewer
    than ``min_docs`` stay: these are copies, of which only fragments would be left.
    Blank lines have no template.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text")).where("doc is not null")
    rows = stored(texts.mapInArrow(_templates, "doc long, line int, template long, new boolean, part float"), "templates")
    seen = rows.groupBy("template").agg(
        F.count_if("new").alias("docs"), F.min(F.struct("doc", "part")).alias("first"))
    seen = seen.where((F.col("docs") >= min_docs) | ((F.col("docs") >= 2) & (F.col("template").bitwiseAND(1) == 1)))
    # Lines in few documents are looked at for each pair of documents, the others all together.
    other = F.when(F.col("docs") < min_docs, F.col("first.doc"))
    pairs = rows.join(seen, "template").where("doc <> first.doc").groupBy("doc", other.alias("other")).agg(
        F.collect_set("line").alias("lines"), F.sum("part").alias("here"), F.sum("first.part").alias("there"))
    # With these parts of both texts shared, the shared text is less than half of all text in the two.
    apart = 1 / F.col("here") + 1 / F.col("there") > 3
    return (
        pairs.where(F.col("other").isNull() | apart)
        .groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines")).withColumnRenamed("doc", id_col)
    )


def drop_recurring_lines(docs: DataFrame, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without recurring lines, plus ``dropped_lines`` (how many went).

    Rows that lose nothing keep their text as it was, also null or empty ones and
    rows without an id.  A document made of recurring lines alone becomes empty.
    Other columns stay as they are; one named ``dropped_lines`` is replaced.
    """
    drop = recurring_lines(docs, min_docs, id_col, text_col).select(F.col(id_col).alias("drop_from"), F.col("lines").alias("drop_lines"))
    gone = drop["drop_lines"]
    lines = F.split(docs[text_col], "\n", -1)
    left = F.filter(lines, lambda line, i: ~F.array_contains(gone, i))
    joined = docs.join(drop, docs[id_col] == drop["drop_from"], "left")
    return joined.select(
        *[F.when(gone.isNull(), docs[text_col]).otherwise(F.array_join(left, "\n")).alias(c) if c == text_col else docs[f"`{c}`"]
          for c in docs.columns if c.lower() != "dropped_lines"],
        F.coalesce(F.size(gone), F.lit(0)).alias("dropped_lines"))
