"""Words of many texts at once, as 64-bit hashes, with numpy inside Spark tasks.

The texts of an Arrow batch are laid end to end as UTF-8 bytes.  Prefix sums of
``byte * BASE**position`` (modulo 2**64) then give every word's hash by one
subtraction and one multiplication, so no Python code runs per word.  A word is
a run of ASCII letters, digits and bytes above 127, with ASCII letters in lower
case; everything else separates words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)

# Odd, so it has an inverse modulo 2**64; any odd constant works.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

# Byte classes: the lower-case form of a byte in a word, 0 for a separator.
FOLDED = np.zeros(256, dtype=np.uint8)
for _b in range(256):
    if _b >= 128 or chr(_b).isalnum():
        FOLDED[_b] = ord(chr(_b).lower()) if _b < 128 else _b


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Tables:
    """Power tables of this worker process, grown when a longer batch arrives."""

    up = _powers(BASE, 1)
    down = _powers(INVERSE, 1)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            cls.up, cls.down = _powers(BASE, size), _powers(INVERSE, size)
        return cls.up[:n], cls.down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class Words:
    """Words of a batch in reading order: hash, text index, first byte and end byte."""

    hashes: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    raw: np.ndarray  # all bytes; each text is followed by one newline
    text_start: np.ndarray  # first byte of each text, and the end of the last


def split_words(texts: list[str | None], table: np.ndarray = FOLDED) -> Words:
    """Hash all words of ``texts``; null counts as empty.

    ``table`` maps each byte to the byte that is hashed, with 0 for separators.
    """
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    sizes = np.fromiter((len(p) + 1 for p in parts), dtype=np.int64, count=len(parts))
    text_start = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
    raw = np.frombuffer(b"\n".join(parts) + b"\n" if parts else b"", dtype=np.uint8)
    folded = table[raw]
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = folded != 0
    change = np.diff(inside)
    start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    up, down = _Tables.of(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(folded.astype(np.uint64) * up[:-1], out=sums[1:], dtype=np.uint64)
    hashes = mix((sums[end] - sums[start]) * down[start])
    doc = np.searchsorted(text_start, start, side="right") - 1
    return Words(hashes, doc, start, end, raw, text_start)


def shingles(words: Words, n_texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every run of ``size`` words.

    A text of 1 to ``size - 1`` words has one shingle, made of all its words; a
    text without words has none.
    """
    h, doc = words.hashes, words.doc
    counts = np.bincount(doc, minlength=n_texts)
    first = np.cumsum(counts) - counts
    if len(h) >= size:
        runs = np.zeros(len(h) - size + 1, dtype=np.uint64)
        for i in range(size):
            runs = runs * np.uint64(BASE) + h[i : len(h) - size + 1 + i]
        whole = doc[: len(runs)] == doc[size - 1 :]
        runs, owner = mix(runs[whole]), doc[: len(whole)][whole]
    else:
        runs, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.zeros(len(short), dtype=np.uint64)
        for i in range(size - 1):
            more = counts[short] > i
            extra[more] = extra[more] * np.uint64(BASE) + h[first[short[more]] + i]
        runs, owner = np.concatenate([runs, mix(extra)]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        runs, owner = runs[order], owner[order]
    return runs, owner
