"""Context-tree weighting over bytes, on counts of all runs of a corpus.

A run is a byte with the ``DEPTH`` bytes before it, packed into one integer: the
newest context byte highest, the predicted byte lowest.  Sorting runs thus sorts
them by context, and dropping the lowest context byte gives the next shorter one.

A byte is predicted as eight binary decisions.  In every context each decision
has a Krichevsky-Trofimov estimate from its own counts.  A context's evidence is
the mean of its own estimate's and of its longer contexts' evidence together;
their shares are the weights by which predictions of all depths are mixed.

Contexts of two bytes and more are worked out group by group, one per pair of
newest bytes.  The two shortest depths have at most 257 contexts and come last.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)

DEPTH = 5
# Depth of the contexts that share a group.
SHARED = 2
# What comes before a text, and what ends it.
END = b"\n"


def run_keys(text: np.ndarray) -> np.ndarray:
    """The run of every byte after the first ``DEPTH``."""
    keys = np.zeros(max(0, len(text) - DEPTH), np.int64)
    for back in range(1, DEPTH + 1):
        keys = keys << 8 | text[DEPTH - back : len(text) - back]
    return keys << 8 | text[DEPTH:]


def shorter(runs: np.ndarray) -> np.ndarray:
    """The same runs without their oldest context byte."""
    return runs >> 16 << 8 | runs & 255


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x of 0.5 and more, by Stirling's series from x + 8 on."""
    product = np.ones_like(x)
    for i in range(8):
        product *= x + i
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7) - np.log(product)


def one_depth(runs: np.ndarray, counts: np.ndarray, longer: list | None = None) -> tuple[list, list]:
    """Estimates of one depth, from its sorted distinct ``runs`` and their counts.

    ``longer`` has, for each of the eight decisions, the log evidence of the
    decision's nodes one depth further, and for each node a row of ``runs`` in it.
    Returns for each decision (weight of the own estimate, estimate) by row, and
    (first row, log evidence) by node.
    """
    by_row, by_node = [], []
    for j in range(8):
        path, bit = runs >> (8 - j), runs >> (7 - j) & 1
        first = np.flatnonzero(np.diff(path, prepend=-1))
        node = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(runs))))
        total, ones = np.bincount(node, counts), np.bincount(node, counts * bit)
        evidence = log_gamma(ones + 0.5) + log_gamma(total - ones + 0.5) - log_gamma(total + 1) - math.log(math.pi)
        weight = np.ones(len(first))
        if longer:
            row, value = longer[j]
            own = evidence - math.log(2)
            evidence = np.logaddexp(own, np.bincount(node[row], value, len(first)) - math.log(2))
            weight = np.exp(own - evidence)
        estimate = (np.where(bit == 1, ones[node], (total - ones)[node]) + 0.5) / (total[node] + 1)
        by_row.append((weight[node], estimate))
        by_node.append((first, evidence))
    return by_row, by_node


def mix_depths(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """Chances of the eight decisions of each run, mixed over the depths from ``DEPTH`` to ``SHARED``.

    Also returns the distinct runs of depth ``SHARED``, and their nodes.
    """
    at, longer, chances = np.arange(len(runs)), None, np.zeros((8, len(runs)))
    for depth in range(DEPTH, SHARED - 1, -1):
        by_row, by_node = one_depth(runs, counts, longer)
        for j, (weight, estimate) in enumerate(by_row):
            chances[j] += weight[at] * (estimate[at] - chances[j])
        if depth > SHARED:
            runs, up = np.unique(shorter(runs), return_inverse=True)
            counts, at = np.bincount(up, counts), up[at]
            longer = [(up[first], evidence) for first, evidence in by_node]
    return chances, runs, by_node


def _by_pair(runs: DataFrame) -> DataFrame:
    return runs.withColumn("pair", F.shiftright("run", 8 * (DEPTH - SHARED + 1)))


def _sorted_group(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    runs, counts = (table[c].to_numpy() for c in ("run", "n"))
    order = np.argsort(runs)
    return runs[order], counts[order]


def _group_evidence(table: pa.Table) -> pa.Table:
    _, runs, by_node = mix_depths(*_sorted_group(table))
    path = np.concatenate([(1 << j) + ((runs[first] & 255) >> (8 - j)) for j, (first, _) in enumerate(by_node)])
    newest = np.full(len(path), runs[0] >> 16)
    return pa.table({"context": newest, "node": path, "evidence": np.concatenate([e for _, e in by_node])})


def short_contexts(runs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weights and estimates of the contexts of one byte and none, as (start, slope) by decision.

    A chance p from the longer contexts becomes start + slope * p.  Both arrays
    have a row for each decision and a column for each run of depth 1; runs that
    do not occur have no use.
    """
    groups = _by_pair(runs).groupBy("pair").applyInArrow(_group_evidence, "context long, node long, evidence double")
    # At most 256 contexts with 255 nodes, and 256 contexts with 256 bytes.
    found = groups.groupBy("context", "node").agg(F.sum("evidence")).toPandas().to_numpy()
    newest = F.shiftright("run", 8 * DEPTH) * 256 + F.col("run").bitwiseAND(F.lit(255))
    counts = runs.groupBy(newest.alias("run")).agg(F.sum("n")).toPandas().to_numpy(np.int64)
    counts = counts[np.argsort(counts[:, 0])].reshape(-1, 2)
    pairs, n = counts[:, 0], counts[:, 1]

    level = found[:, 1].astype(np.int64)
    decision = np.floor(np.log2(level)).astype(np.int64)
    longer = []
    for j in range(8):
        here = decision == j
        path = (found[here, 0].astype(np.int64) << j) + level[here] - (1 << j)
        longer.append((np.searchsorted(pairs >> (8 - j), path), found[here, 2]))
    one, nodes = one_depth(pairs, n, longer)
    last, up = np.unique(pairs & 255, return_inverse=True)
    none, _ = one_depth(last, np.bincount(up, n), [(up[first], evidence) for first, evidence in nodes])

    start, slope = np.zeros((8, 1 << 16)), np.zeros((8, 1 << 16))
    for j in range(8):
        (w1, e1), (w0, e0) = one[j], (x[up] for x in none[j])
        start[j, pairs] = w0 * e0 + (1 - w0) * w1 * e1
        slope[j, pairs] = (1 - w0) * (1 - w1)
    return start, slope


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Binary values that hold the parts of ``values`` from each of ``first`` on."""
    offsets = np.append(first, len(values)).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def unpacked(contexts: np.ndarray, following: list[bytes], chances: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Runs and their chances, from the columns of ``context_chances``."""
    sizes = np.fromiter(map(len, following), np.int64, len(following))
    runs = np.repeat(contexts, sizes) << 8 | np.frombuffer(b"".join(following), np.uint8)
    return runs, np.frombuffer(b"".join(chances), np.float32)


def context_chances(runs: DataFrame) -> DataFrame:
    """log10 probabilities of the bytes after each context: (context, following, chances).

    ``runs`` has each run once, with how often it was seen (n, may be 0).  A
    context's row has the last bytes of its runs and their 32-bit values.
    """
    if runs.isEmpty():
        return runs.select(F.col("run").alias("context"), F.lit(b"").alias("following"), F.lit(b"").alias("chances"))
    start, slope = short_contexts(runs)

    def chances(table: pa.Table) -> pa.Table:
        keys, counts = _sorted_group(table)
        deep, _, _ = mix_depths(keys, counts)
        pair = keys >> 8 * DEPTH << 8 | keys & 255
        values = np.log10(start[:, pair] + slope[:, pair] * deep).sum(0).astype(np.float32)
        first = np.flatnonzero(np.diff(keys >> 8, prepend=-1))
        return pa.table({"context": keys[first] >> 8, "following": _packed((keys & 255).astype(np.uint8), first), "chances": _packed(values, first)})

    return _by_pair(runs).groupBy("pair").applyInArrow(chances, "context long, following binary, chances binary")


def text_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of every byte of the texts and of their ends, and how many of them each text has."""
    joined = np.frombuffer(b"".join(END * DEPTH + t + END for t in texts), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    filling = (np.cumsum(sizes + DEPTH) - sizes - DEPTH)[:, None] + np.arange(DEPTH)
    inside = np.ones(len(joined), bool)
    inside[filling.ravel()] = False
    return run_keys(joined)[inside[DEPTH:]], sizes
