"""Alignment of two tokenizers on the same texts: which tokens overlap, and where both end.

All documents of a slice are merged in lockstep.  The state is one vector of
token positions per tokenizer.  In each step every document links its two
current tokens and moves on from the one that ends first, or from both, which is
a cut between groups.  Finished documents leave the vectors.  A long document
enters as several stretches, so that few steps have short vectors.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.batches import text_slices
from cardsentry.llm.storage import stored
from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)

# Characters aligned at once; each slice lists its distinct pairs of tokens once.
SLICE = 1 << 19
# Tokens after which a long document goes on as another stretch, from the next common end.
STRETCH = 1024
# Distinct words a task remembers before it starts anew.
REMEMBERED = 250_000
# New words tokenized at once; the tokenizer's own results take far more memory than their ids.
LEARNED = 4096

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
PARTS = pa.schema({
    "block": pa.int64(), "doc_id": pa.int64(), **dict.fromkeys(COUNTS, pa.int64()), "groups_sha256": pa.string(),
    "places": pa.binary(), "times": pa.binary(), "place": pa.int32(), "pair": pa.int64(), "docs": pa.int64()})
PARTS_DDL = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "places binary, times binary, place int, pair long, docs long")

# A blank next to other white space or at the end, where words are not tokenized for themselves.
ODD_BLANKS = re.compile(r" \s|\s |\s\Z")


def byte_signs() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    from tokenizers.pre_tokenizers import ByteLevel

    spell = ByteLevel(add_prefix_space=False, use_regex=False)
    # Characters whose UTF-8 forms hold every byte that occurs in UTF-8.
    codes = [*range(0x800), 0x800, *range(0x1000, 0x10000, 0x1000), 0x10000, *range(0x40000, 0x110000, 0x40000)]
    return {sign: byte for c in map(chr, codes) for sign, byte in zip(spell.pre_tokenize_str(c)[0][0], c.encode())}


class Side:
    """Tokens of all remembered words by one tokenizer, end to end."""

    def __init__(self, spelling: list[bytes]):
        self.spelling = spelling
        self.sizes = np.array([len(s) for s in spelling], np.int64)
        self.ids, self.first = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def add(self, words: list[list[int]]) -> None:
        self.ids = np.concatenate([self.ids, *(np.array(w, np.int64) for w in words)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(w) for w in words])])

    def tokens(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of ``words`` in a row, and how many each word has."""
        counts = self.first[words + 1] - self.first[words]
        shift = self.first[words] - (np.cumsum(counts) - counts)
        return self.ids[np.repeat(shift, counts) + np.arange(counts.sum())], counts


class TwoTokenizers:
    """Both tokenizers' tokens of a blank and a text, worked out once per word.

    A text is cut before its blanks.  There a byte-level tokenizer ends a token,
    and so does a piece tokenizer whose pieces have blanks at their start only.
    Texts with blanks next to other white space are one word.
    """

    def __init__(self, bytes_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(bytes_path), SentencePieceProcessor(model_file=pieces_path)
        self.a.encode_special_tokens = True
        signs = byte_signs()
        self.a_spelling = [bytes(signs.get(c, 0) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_spelling = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.whole = any(re.search("[^▁]▁", p) for p in pieces)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.sides = Side(self.a_spelling), Side(self.b_spelling)
        self.exact = np.zeros(0, bool)

    def words(self, text: str) -> list[str]:
        return [text] if self.whole or ODD_BLANKS.search(f" {text}") else text.split(" ")

    def learn(self, words: list[str]) -> None:
        found = [e.ids for e in self.a.encode_batch([f" {w}" for w in words], add_special_tokens=False)], self.b.encode(words, num_threads=1)
        exact = [all(b"".join(side.spelling[i] for i in ids) == f" {w}".encode() for side, ids in zip(self.sides, both))
                 for w, *both in zip(words, *found)]
        for side, ids in zip(self.sides, found):
            side.add(ids)
        self.exact = np.concatenate([self.exact, np.array(exact, bool)])
        self.known.update(zip(words, range(len(self.known), len(self.exact))))

    def places(self, texts: list[str]) -> list[np.ndarray]:
        """Each text as places of its words; nothing for texts that the tokens do not give back."""
        if len(self.known) > REMEMBERED:
            self.forget()
        split = [self.words(t) if t else [] for t in texts]
        new = {w: None for words in split for w in words if w not in self.known}
        words = list(new)
        for lo in range(0, len(words), LEARNED):
            self.learn(words[lo : lo + LEARNED])
        found = [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in split]
        return [p if self.exact[p].all() else p[:0] for p in found]


def stretches(ends_a: np.ndarray, ends_b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Last tokens (of the first tokenizer) of all stretches; ``last`` has those of the documents."""
    first = np.append(0, last[:-1] + 1)
    more = np.concatenate([np.arange(a + STRETCH, b, STRETCH) for a, b in zip(first, last)])
    while True:
        apart = ends_b[np.searchsorted(ends_b, ends_a[more])] != ends_a[more]
        if not apart.any():
            return np.union1d(last, more)
        more = more + apart


def merge(ends_a: np.ndarray, ends_b: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Positions of linked tokens (a, b), and of the last tokens before each cut (a, b), in any order.

    ``ends_a`` and ``ends_b`` have the byte offset after each token.  The
    stretches that end with the tokens ``last`` are merged in lockstep.
    """
    a = np.append(0, last[:-1] + 1)
    b = np.append(0, np.searchsorted(ends_b, ends_a[last[:-1]]) + 1)
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        end_a, end_b = ends_a[a], ends_b[b]
        both = end_a == end_b
        cuts.append((a[both], b[both]))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a <= last
        if not going.all():
            a, b, last = a[going], b[going], last[going]
    return *map(np.concatenate, zip(*links)), *map(np.concatenate, zip(*cuts))


def _spelt_ids(n: int, inner: str, final: str) -> list[str]:
    return [f"{i}{inner}" for i in range(n)] + [f"{i}{final}" for i in range(n)]


class Aligner:
    """Aligns slices of texts and describes the result as rows of ``PARTS``."""

    def __init__(self, bytes_path: str, pieces_path: str):
        self.tokenizers = TwoTokenizers(bytes_path, pieces_path)
        self.size_a, self.size_b = len(self.tokenizers.a_spelling), len(self.tokenizers.b_spelling)
        self.spelt = np.array(_spelt_ids(self.size_a, ",", "|") + _spelt_ids(self.size_b, ",", ";"), bytes)

    def groups(self, ids: tuple, cuts: tuple) -> np.ndarray:
        """The ids of all groups in reading order, as places in ``spelt``."""
        (ids_a, ids_b), (cut_a, cut_b) = ids, cuts
        group_a, group_b = (np.repeat(np.arange(len(c)), np.diff(c, prepend=-1)) for c in cuts)
        at_a = np.arange(len(ids_a)) + np.append(0, cut_b[:-1] + 1)[group_a]
        at_b = np.arange(len(ids_b)) + (cut_a + 1)[group_b]
        last_a, last_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
        last_a[cut_a], last_b[cut_b] = True, True
        code = np.empty(len(ids_a) + len(ids_b), np.int64)
        code[at_a] = ids_a + self.size_a * last_a
        code[at_b] = ids_b + self.size_b * last_b + 2 * self.size_a
        return code

    def rows(self, block: int, doc_ids: list, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
        found = self.tokenizers.places([t or "" for t in texts])
        used = np.array([i for i, p in enumerate(found) if len(p)], np.int64)
        n = len(texts)
        columns: dict[str, list | np.ndarray] = {c: np.zeros(n, np.int64) for c in COUNTS}
        columns |= {"block": np.full(n, block), "doc_id": doc_ids, "groups_sha256": [""] * n, "places": [b""] * n, "times": [b""] * n}
        if len(used):
            yield self.align(block, used, [found[i] for i in used], columns)
        yield self.batch(columns)

    def align(self, block: int, used: np.ndarray, words: list[np.ndarray], columns: dict) -> pa.RecordBatch:
        """Fill in ``columns`` for the texts ``used``; returns the rows of the slice's pairs."""
        first = np.cumsum([0, *map(len, words[:-1])])
        joined = np.concatenate(words)
        (ids_a, per_a), (ids_b, per_b) = (side.tokens(joined) for side in self.tokenizers.sides)
        n_a, n_b = np.add.reduceat(per_a, first), np.add.reduceat(per_b, first)
        ends_a, ends_b = (np.cumsum(side.sizes[ids]) for side, ids in zip(self.tokenizers.sides, (ids_a, ids_b)))
        last = np.cumsum(n_a) - 1
        link_a, link_b, *cuts = merge(ends_a, ends_b, stretches(ends_a, ends_b, last))
        cuts = [np.sort(c) for c in cuts]
        doc = np.repeat(np.arange(len(used)), n_a)

        columns["n_a"][used], columns["n_b"][used] = n_a, n_b
        columns["n_groups"][used] = np.bincount(doc[cuts[0]], minlength=len(used))
        columns["n_links"][used] = np.bincount(doc[link_a], minlength=len(used))
        code = self.groups((ids_a, ids_b), cuts)
        borders = np.append(0, np.cumsum(n_a + n_b))

        size = self.size_a * self.size_b
        held, times = np.unique(doc[link_a] * size + ids_a[link_a] * self.size_b + ids_b[link_b], return_counts=True)
        pairs, places, docs = np.unique(held % size, return_inverse=True, return_counts=True)
        places = places.astype(np.min_scalar_type(len(pairs)))
        starts = np.append(np.searchsorted(held, np.arange(len(used)) * size), len(held))
        for k, i in enumerate(used):
            text = self.spelt[code[borders[k] : borders[k + 1]]].tobytes().replace(b"\0", b"")
            columns["groups_sha256"][i] = hashlib.sha256(text[:-1]).hexdigest()
            part = slice(starts[k], starts[k + 1])
            columns["places"][i] = places[part].tobytes()
            columns["times"][i] = times[part].astype(np.min_scalar_type(times[part].max())).tobytes()
        return self.batch({"block": np.full(len(pairs), block), "place": np.arange(len(pairs), dtype=np.int32), "pair": pairs, "docs": docs})

    def batch(self, columns: dict) -> pa.RecordBatch:
        n = len(columns["block"])
        return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in PARTS], PARTS)


def _align(bytes_path: str, pieces_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(bytes_path, pieces_path), TaskContext.get().partitionId() << 32
        for ids, texts in text_slices(batches, size=SLICE):
            yield from aligner.rows(block, ids, texts)
            block += 1

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up each document's links.  Every block's pairs come before its documents, in order of their places."""
    block, counts, best = None, [], []
    for batch in batches:
        blocks = batch["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
        for lo, hi in zip(cuts, cuts[1:]):
            rows = batch.slice(lo, hi - lo)
            if blocks[lo] != block:
                block, counts, best = blocks[lo], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
            pairs = rows.filter(pc.is_valid(rows["place"]))
            counts.append(pairs["count"].to_numpy(zero_copy_only=False).astype(np.int64))
            best.append(pairs["best"].to_numpy(zero_copy_only=False).astype(bool))
            docs = rows.filter(pc.is_null(rows["place"]))
            if not len(docs):
                continue
            counts, best = [np.concatenate(counts)], [np.concatenate(best)]
            sums = []
            for held, times in zip(docs["places"].to_pylist(), docs["times"].to_pylist(), strict=True):
                at = np.frombuffer(held, np.min_scalar_type(len(counts[0])))
                often = np.frombuffer(times, f"u{len(times) // len(at)}").astype(np.int64) if len(at) else at
                sums.append((int(often[best[0][at]].sum()), int((often * counts[0][at]).sum())))
            n_best, count_sum = (pa.array(c, pa.int64()) for c in zip(*sums))
            kept = docs.select(["doc_id", *COUNTS, "groups_sha256"])
            yield pa.record_batch([*kept.columns, n_best, count_sum], names=[*kept.schema.names, "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, bytes_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align a byte-level tokenizer (a) and a piece tokenizer with byte fallback (b) on every text after a blank.

    The paths are files for the tokenizers and sentencepiece libraries, readable
    on every executor.  Special tokens' strings are plain text.  Returns per row
    doc_id, n_a, n_b (tokens), n_groups (stretches between common ends), n_links
    (pairs of tokens that share a byte), n_best (links to the token b that the
    token a is linked with in most documents; ties all count), count_sum (over
    the links, documents that have the linked pair) and groups_sha256 (digest of
    the ids, as "a1,a2|b1;a3|b2,b3").

    Texts that are null, empty or not given back by their tokens have no tokens:
    zeros and an empty digest.  Ids may be null or repeated; each row counts for
    itself.  Other columns are ignored, whatever their names.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    parts = stored(rows.mapInArrow(_align(bytes_path, pieces_path), PARTS_DDL), "alignment-blocks")
    from sentencepiece import SentencePieceProcessor

    size_b = SentencePieceProcessor(model_file=pieces_path).get_piece_size()
    asked = parts.where("place is not null").select("block", "place", "pair", "docs")
    pairs = asked.groupBy("pair").agg(F.sum("docs").alias("count"))
    # A token has at most as many pairs as the other vocabulary has tokens.
    most = F.max("count").over(Window.partitionBy(F.floor(F.col("pair") / size_b)))
    pairs = pairs.withColumn("best", F.col("count") == most)
    texts = parts.where("place is null").select("block", "doc_id", *COUNTS, "groups_sha256", "places", "times")
    together = texts.unionByName(asked.join(pairs, "pair").select("block", "place", "count", "best"), allowMissingColumns=True)
    dealt = together.repartition("block").sortWithinPartitions("block", F.col("place").isNull(), "place")
    return dealt.mapInArrow(_add_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                     "n_best long, count_sum long")
