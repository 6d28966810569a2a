"""Self-join of documents by n-gram Jaccard similarity, through a MinHash forest.

1. Each text becomes a 64-value MinHash signature of its word shingles, cut into
   16 labels of four values.  Texts with the same shingles collapse to one
   representative, so copies are never compared with each other.
2. Every label position is one tree of the forest: labels in sorted order are a
   prefix trie.  Matching starts with whole labels and shortens the prefix until
   the chance of finding a pair at the threshold reaches the target recall.
3. A walk over each sorted tree keeps a few mutually different leaders per
   prefix.  Every text is tied to one leader, and leaders that the same text
   loosely resembles are tied to each other.  Two texts at the threshold resemble
   a common leader, so they end up together without listing pairs.
4. The components of these ties are compared exactly, on whole shingle sets, in
   blocks of texts of similar length.  A block travels as the shingles that most
   of its texts have, plus what each text differs in, and only blocks whose set
   sizes can reach the threshold meet.  Link counts and a spanning tree of the
   links are all that leaves a comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.batches import text_slices
from cardsentry.llm.components import connected_components
from cardsentry.llm.storage import stored
from cardsentry.llm.words import mix, shingles, split_words
from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)

TREES, LABEL = 16, 4
# A text this close to a leader needs no leader of its own; one less close is tied to it all the same.
NEAR_LEADER, TIED = 0.85, 0.4
# Shingle sets in a block, and shingles of all its sets; one task compares two blocks.
BLOCK, BLOCK_SHINGLES = 256, 1 << 20
# Bits of the filter that holds back texts outside all clusters, kept as bitmaps of 2**BITMAP bits: 8 MB at most.
FILTER_BITS, BITMAP = 1 << 26, 15


def prefix_length(threshold: float, recall: float) -> int:
    """Longest label prefix whose trees together find a pair at ``threshold`` with chance ``recall``."""
    for length in range(LABEL, 1, -1):
        if 1 - (1 - threshold**length) ** TREES >= recall:
            return length
    return 1


def _signatures(shingle: int):
    seeds = mix(np.arange(1, TREES * LABEL + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            found = split_words(texts)
            grams, owner = shingles(found, len(texts), shingle)
            count = np.bincount(owner, minlength=len(texts))
            some = np.flatnonzero(count)
            first = (np.cumsum(count) - count)[some]
            if not len(some):
                continue
            low = np.empty((len(some), TREES * LABEL), dtype=">u2")
            for i, seed in enumerate(seeds):
                low[:, i] = np.minimum.reduceat(grams * seed, first) >> np.uint64(32) & np.uint64(0xFFFF)
            digest = [np.add.reduceat(mix(grams ^ np.uint64(salt)), first).view(np.int64) for salt in (1, 2)]
            labels = np.frombuffer(low.tobytes(), dtype=">i8").astype(np.int64)
            yield pa.record_batch({
                "doc": pa.array([ids[i] for i in some], pa.int64()),
                "digest_1": pa.array(digest[0]), "digest_2": pa.array(digest[1]),
                "labels": pa.FixedSizeListArray.from_arrays(pa.array(labels), TREES).cast(pa.list_(pa.int64())),
                "size": pa.array(count[some].astype(np.int64)),
            })

    return run


class Leaders:
    """Mutually different texts of one prefix, and which of them are known to hang together."""

    def __init__(self):
        self.labels, self.ids, self.root = np.zeros((0, TREES * LABEL), np.uint16), np.zeros(0, np.int64), []

    def _top(self, i: int) -> int:
        while self.root[i] != i:
            i = self.root[i]
        return i

    def tie(self, labels: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tie texts to the leaders they resemble; texts unlike any become leaders.

        Returns one tie per text at most, and one per two groups of leaders that
        a text brings together.
        """
        alike = [(labels == leader).mean(1) for leader in self.labels]
        covered = np.zeros(len(ids), bool)
        for a in alike:
            covered |= a >= NEAR_LEADER
        new = []
        while not covered.all():
            i = int(np.argmin(covered))
            new.append(i)
            alike.append((labels == labels[i]).mean(1))
            covered |= alike[-1] >= NEAR_LEADER
        self.labels, self.ids = np.vstack([self.labels, labels[new]]), np.concatenate([self.ids, ids[new]])
        self.root += range(len(self.root), len(self.ids))
        near = np.stack(alike) >= TIED
        first = near.argmax(0)
        left, right = [ids], [self.ids[first]]
        other, text = np.nonzero(near)
        for a, b in np.unique(np.stack([first[text], other], 1)[first[text] != other], axis=0).tolist():
            a, b = self._top(a), self._top(b)
            if a != b:
                self.root[max(a, b)] = min(a, b)
                left.append(self.ids[[a]])
                right.append(self.ids[[b]])
        return np.concatenate(left), np.concatenate(right)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie the texts of sorted trees together; only the current prefix's leaders are kept from row to row."""
    at, leaders = None, Leaders()
    for batch in batches:
        tree, prefix, ids = (batch[c].to_numpy(zero_copy_only=False) for c in ("tree", "prefix", "doc"))
        if not len(ids):
            continue
        labels = batch["labels"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint16).reshape(len(ids), -1)
        cuts = np.flatnonzero((tree[1:] != tree[:-1]) | (prefix[1:] != prefix[:-1])) + 1
        ties = []
        for lo, hi in zip([0, *cuts], [*cuts, len(ids)], strict=True):
            if (tree[lo], prefix[lo]) != at:
                at, leaders = (tree[lo], prefix[lo]), Leaders()
            ties.append(leaders.tie(labels[lo:hi], ids[lo:hi]))
        a, b = (np.concatenate(x) for x in zip(*ties, strict=True))
        yield pa.record_batch({"a": pa.array(a[a != b]), "b": pa.array(b[a != b])})


def _sets(shingle: int):
    """Shingle set of each text, as sorted 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, names=("doc", "cluster", "copies", "block")):
            grams, owner = shingles(split_words(texts), len(texts), shingle)
            ends = np.searchsorted(owner, np.arange(len(texts) + 1))
            sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch({
                **{k: pa.array([r[i] for r in rows], pa.int64()) for i, k in enumerate(("doc", "cluster", "copies", "block"))},
                "grams": pa.array(sets, pa.binary()),
            })

    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets; hashes in one set only are skipped."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = count[column] > 1
    owner, column = owner[keep], np.unique(column[keep], return_inverse=True)[1]
    common = np.zeros((n, n), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    step = max(1, 4_000_000 // n)
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [lo, lo + step])
        table = np.zeros((n, int(column[b - 1]) - lo + 1), dtype=np.float32)
        table[owner[a:b], column[a:b] - lo] = 1
        common += table @ table.T
    return common


def _pack(key: tuple, table: pa.Table) -> pa.Table:
    """One row for a block: its majority shingles, and each text's difference from them."""
    docs, at = np.unique(table["doc"].to_numpy(), return_index=True)
    sets = [np.frombuffer(table["grams"][int(i)].as_py(), dtype=np.uint64) for i in at]
    grams, count = np.unique(np.concatenate(sets), return_counts=True)
    common = grams[count * 2 > len(sets)]
    size = [len(s) for s in sets]
    return pa.table({
        "cluster": [key[0].as_py()], "block": [key[1].as_py()], "low": [min(size)], "high": [max(size)],
        "docs": [docs.tolist()], "copies": [table["copies"].to_numpy()[at].tolist()], "common": [common.tobytes()],
        "differs": [[np.setxor1d(s, common, assume_unique=True).tobytes() for s in sets]],
    })


def _unpack(block: dict) -> list[np.ndarray]:
    """Shingle sets of a block."""
    common = np.frombuffer(block["common"], dtype=np.uint64)
    return [np.setxor1d(common, np.frombuffer(d, dtype=np.uint64), assume_unique=True) for d in block["differs"]]


def _compare(threshold: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        blocks = table.select(["docs", "copies", "common", "differs"]).to_pylist()
        ids = np.array([d for b in blocks for d in b["docs"]], dtype=np.int64)
        copies = np.array([c for b in blocks for c in b["copies"]], dtype=np.int64)
        part = np.repeat(np.arange(len(blocks)), [len(b["docs"]) for b in blocks])
        sets = [s for b in blocks for s in _unpack(b)]
        size = np.array([len(s) for s in sets], dtype=np.float64)
        common = shared_counts(sets).astype(np.float64)
        linked = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-9
        np.fill_diagonal(linked, False)
        if len(blocks) > 1:  # pairs inside one block belong to that block's own comparison
            linked &= part[:, None] != part[None, :]
        root = np.arange(len(ids))
        while True:
            low = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(1))
            low = low[low]
            if (low == root).all():
                break
            root = low
        return pa.table({"a": ids, "b": ids[root], "links": (linked * copies[None, :]).sum(1).astype(np.int64)})

    return run


def possibly_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``; none that is there gets lost.

    The filter's size is fixed.  With very many keys it fills up and lets more rows through.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bitmap, place = F.shiftright(bit, BITMAP), bit.bitwiseAND((1 << BITMAP) - 1)
    bits = wanted.select(bitmap.alias("_bitmap"), place.alias("_place")).groupBy("_bitmap").agg(
        F.bitmap_construct_agg("_place").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    mask = F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), place.bitwiseAND(7).cast("int") + 1)
    return rows.join(F.broadcast(bits), bitmap == F.col("_bitmap")).where(byte.bitwiseAND(mask) > 0).select(*rows.columns)


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    threshold: float = 0.8, shingle: int = 5, recall: float = 0.999,
) -> DataFrame:
    """Group of near copies and number of similar documents, for every document.

    Returns one row per row of ``docs`` with an id: ``id_col``, ``class_id`` (the
    smallest id in its group of documents joined by links) and ``links`` (other
    documents whose shingle sets have a Jaccard similarity of ``threshold`` or
    more).  Words ignore case and punctuation.  A null text or one without words
    is alone in its class; a text shorter than a shingle is one shingle.  Rows
    without an id are left out, and other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text")).where("doc is not null")
    signed = stored(texts.mapInArrow(_signatures(shingle), "doc long, digest_1 long, digest_2 long, labels array<long>, size long"), "signatures")
    digest = ["digest_1", "digest_2"]
    kept = stored(signed.groupBy(*digest).agg(
        F.min("doc").alias("rep"), F.count(F.lit(1)).alias("copies"), F.any_value("labels").alias("labels"), F.max("size").alias("size")), "representatives")

    cut = F.shiftright("label", 16 * (LABEL - prefix_length(threshold, recall)))
    places = kept.select("rep", F.posexplode("labels").alias("tree", "label")).select("rep", "tree", cut.alias("prefix"))
    shared = places.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    walk = (
        places.join(shared, ["tree", "prefix"]).join(kept.select("rep", "labels"), "rep")
        .withColumnRenamed("rep", "doc")
        .repartition("tree", "prefix").sortWithinPartitions("tree", "prefix", "doc")
        .mapInArrow(_walk, "a long, b long")
    )
    clusters = connected_components(walk)

    clusters = stored(clusters.join(kept.select(F.col("rep").alias("node"), "copies", "size"), "node"), "clusters")
    # Texts of one band have similar lengths.  Few sets are in a block when they are large, so that its memory is bounded.
    clusters = clusters.withColumn("band", F.floor(F.log("size") / -math.log(threshold)) if threshold < 1 else F.col("size"))
    bands = clusters.groupBy("component", "band").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_SHINGLES)).cast("long").alias("blocks"))
    members = clusters.join(bands, ["component", "band"]).select(
        F.col("node").alias("doc"), F.col("component").alias("cluster"), "copies",
        (F.shiftleft(F.col("band").cast("long"), 32) + F.pmod(F.xxhash64("node"), "blocks")).alias("block"))
    sets = members.join(possibly_in(texts, clusters.select(F.col("node").alias("doc")), "doc"), "doc").select(
        "doc", "cluster", "copies", "block", "text").mapInArrow(_sets(shingle), "doc long, cluster long, copies long, block long, grams binary")
    blocks = stored(sets.groupBy("cluster", "block").applyInArrow(
        _pack, "cluster long, block long, low long, high long, docs array<long>, copies array<long>, common binary, differs array<binary>"), "blocks")
    # Every block meets itself, and once each block of its cluster that can hold a set of similar size.
    one = blocks.select("cluster", F.col("block").alias("i"), F.col("low").alias("low_i"), F.col("high").alias("high_i"))
    two = blocks.select("cluster", F.col("block").alias("j"), F.col("low").alias("low_j"), F.col("high").alias("high_j"))
    reach = (F.col("high_i") >= F.col("low_j") * threshold - 1e-9) & (F.col("high_j") >= F.col("low_i") * threshold - 1e-9)
    meets = one.join(two, "cluster").where((F.col("i") <= F.col("j")) & reach).select(
        "cluster", "i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    found = stored(
        blocks.drop("low", "high").join(meets, ["cluster", "block"])
        .groupBy("cluster", "i", "j").applyInArrow(_compare(threshold), "a long, b long, links long"), "links")

    classes = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = kept.select(*digest, F.col("rep").alias("node"), "copies").join(classes.join(links, "node"), "node", "left").select(
        *digest, F.coalesce("component", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    placed = signed.select("doc", *digest).join(known, digest).select("doc", "class_id", "links")
    wordless = texts.select("doc").join(signed.select("doc"), "doc", "left_anti").select(
        "doc", F.col("doc").alias("class_id"), F.lit(0).cast("long").alias("links"))
    return placed.union(wordless).withColumnRenamed("doc", id_col)


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without near copies: of each group, the row with the smallest id stays.

    Options are those of ``similar_documents``.  Rows without an id stay.
    """
    gone = similar_documents(docs, id_col, text_col, **options).where(F.col("class_id") != F.col(id_col)).select(id_col)
    return docs.join(gone.distinct(), id_col, "left_anti").select(*[f"`{c}`" for c in docs.columns])
