"""Log probability of whole texts under two models learned from a corpus.

The base model is a smoothed count of words.  The main model is context-tree
weighting over the bytes of the same words (see ``context_tree``).

Texts are dealt to blocks of bounded size.  Each block lists its distinct words
and runs of bytes once; their counts are summed over all blocks, turned into
probabilities and sent back to the blocks that asked, so no task holds more than
one block's part of a model, and no row is shuffled per word of text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.batches import text_slices
from cardsentry.llm.context_tree import END, context_chances, text_runs, unpacked
from cardsentry.llm.storage import stored
from cardsentry.llm.words import BASE
from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)

# Characters of text in a block.
BLOCK = 1 << 25
# Texts worked on at once.
SLICE = 1 << 20
# Distinct runs of slices that are held before they are merged.
HELD_RUNS = 4_000_000
# Added to every word's count.
SMOOTHING = 0.1

PARTS = pa.schema({"block": pa.int64(), "texts": pa.binary(), "word": pa.binary(), "run": pa.int64(), "leads": pa.bool_(), "n": pa.int64()})


def _merged(runs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate(runs), return_inverse=True)
    return keys, np.bincount(at, np.concatenate(counts), len(keys)).astype(np.int64)


class Block:
    """Words and runs of the texts of one block, with their counts in the texts to learn from."""

    def __init__(self):
        self.size, self.words, self.runs, self.counts = 0, Counter(), [], []

    def add(self, bodies: list[bytes], learn: list[bool]) -> None:
        self.size += sum(map(len, bodies))
        for used in (True, False):
            texts = [b for b, flag in zip(bodies, learn, strict=True) if flag == used]
            if not texts:
                continue
            tokens = [w for t in texts for w in (*t.split(), END)]
            self.words.update(tokens if used else dict.fromkeys(tokens, 0))
            runs, counts = np.unique(text_runs(texts)[0], return_counts=True)
            self.runs.append(runs)
            self.counts.append(counts * used)
        if sum(map(len, self.runs)) > HELD_RUNS:
            runs, counts = _merged(self.runs, self.counts)
            self.runs, self.counts = [runs], [counts]

    def rows(self) -> Iterator[dict[str, list | np.ndarray]]:
        if self.size or self.words:
            yield {"word": list(self.words), "n": list(self.words.values())}
            runs, counts = _merged(self.runs, self.counts)
            yield {"run": runs, "n": counts, "leads": np.diff(runs >> 8, prepend=-1) != 0}


class Lookup:
    """Values by sorted keys.  Most keys are found by their hash, the others by binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        bits = max(1, (4 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.places = np.zeros(1 << bits, np.int32)
        self.places[self.slots(keys)] = np.arange(len(keys), dtype=np.int32)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(BASE) >> self.shift).view(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = self.places[self.slots(keys)]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = np.searchsorted(self.keys, keys[other])
        return self.values[at]


def _packed(table: pa.Table) -> bytes:
    """A table as compressed bytes; many small rows travel as one."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _batch(block: int, columns: dict) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    columns = columns | {"block": np.full(n, block)}
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in PARTS], PARTS)


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every slice of texts in its block, in lower case with single blanks, then the block's words and runs."""
    number, block = TaskContext.get().partitionId() << 32, Block()
    for keys, texts in text_slices(batches, ("doc_id", "learn"), size=SLICE):
        ids, learn = map(list, zip(*keys, strict=True))
        bodies = [b" ".join((t or b"").lower().split()) for t in texts]
        table = pa.table({"doc_id": pa.array(ids, pa.int64()), "learn": pa.array(learn), "body": pa.array(bodies, pa.binary())})
        yield _batch(number, {"texts": [_packed(table)]})
        block.add(bodies, learn)
        if block.size > BLOCK:
            yield from (_batch(number, columns) for columns in block.rows())
            number, block = number + 1, Block()
    yield from (_batch(number, columns) for columns in block.rows())


def _score(unknown: float):
    """Sum up the values of each text's words and runs.  Every block's values come before its texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, words, parts, chances = None, {}, [], None
        for batch in batches:
            blocks = batch["block"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
            for lo, hi in zip(cuts, cuts[1:]):
                rows = batch.slice(lo, hi - lo)
                if blocks[lo] != block:
                    block, words, parts, chances = blocks[lo], {}, [], None
                found = rows.filter(pc.is_valid(rows["word"]))
                words.update(zip(found["word"].to_pylist(), found["value"].to_pylist(), strict=True))
                found = rows.filter(pc.is_valid(rows["context"]))
                if len(found):
                    parts.append(unpacked(found["context"].to_numpy(), found["following"].to_pylist(), found["chances"].to_pylist()))
                texts = rows.filter(pc.is_valid(rows["texts"]))
                if len(texts) and chances is None:
                    runs, values = map(np.concatenate, zip(*parts, strict=True))
                    order = np.argsort(runs)
                    chances, parts = Lookup(runs[order], values[order]), []
                for packed in texts["texts"].to_pylist():
                    table = pa.ipc.open_stream(packed).read_all()
                    bodies = table["body"].to_pylist()
                    asked, sizes = text_runs(bodies)
                    scores = np.add.reduceat(chances[asked], np.cumsum(sizes) - sizes, dtype=np.float64)
                    base = [np.array([words[w] for w in (*b.split(), END)]) for b in bodies]
                    yield pa.record_batch({
                        "doc_id": table["doc_id"].combine_chunks(), "learn": table["learn"].combine_chunks(),
                        "n_tokens": pa.array(map(len, base), pa.int64()), "n_known": pa.array([int((b > unknown).sum()) for b in base], pa.int64()),
                        "base_score": pa.array([b.sum() for b in base], pa.float64()), "score": pa.array(scores)})

    return run


def text_likelihoods(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by models learned from the rows where ``learn`` is true.

    A text is its words in lower case (ASCII letters only) and then one end;
    words are divided by ASCII white space.  Null counts as empty, which leaves
    the end alone.  Returns per row doc_id, learn, n_tokens (words and the end),
    n_known (those seen in learning), train_tokens, and the log10 probability of
    the text by words (base_score) and by bytes (score).  A null ``learn`` counts
    as false.  Ids may be null or repeated; each row is scored for itself.  Other
    columns are ignored, whatever their names.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.col(text_col).cast("string").cast("binary").alias("text"))
    parts = stored(rows.mapInArrow(_deal, "block long, texts binary, word binary, run long, leads boolean, n long"), "likelihood-blocks")

    asked_words = parts.where("word is not null").select("block", "word", "n")
    words = asked_words.groupBy("word").agg(F.sum("n").alias("n"))
    total = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    room = total.tokens + SMOOTHING * (total.distinct + 1)
    value = F.log10((F.col("n") + SMOOTHING) / F.lit(room))
    unknown = docs.sparkSession.range(1).select(F.log10((F.lit(0) + F.lit(SMOOTHING)) / F.lit(room))).first()[0]

    runs = stored(parts.where("run is not null").groupBy("run").agg(F.sum("n").alias("n")), "likelihood-runs")

    known = asked_words.drop("n").join(words.select("word", value.alias("value")), "word")
    asked_contexts = parts.where("leads").select("block", F.shiftright("run", 8).alias("context"))
    chances = asked_contexts.join(context_chances(runs), "context")
    texts = parts.where("texts is not null").select("block", "texts")
    together = texts.unionByName(known, allowMissingColumns=True).unionByName(chances, allowMissingColumns=True)
    dealt = together.repartition("block").sortWithinPartitions("block", F.col("texts").isNotNull())
    return dealt.mapInArrow(
        _score(unknown), "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double"
    ).withColumn("train_tokens", F.lit(total.tokens).cast("long"))
