"""Arrow batches of texts, cut into slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)

# Characters worked on at once; a longer text is a slice of its own.
SLICE = 1 << 18
# Rows turned into Python strings at a time.
ROWS = 64


def slices(texts: list[str | None], size: int = SLICE) -> Iterator[tuple[int, int]]:
    """Bounds of runs of whole texts with about ``size`` characters."""
    start = held = 0
    for i, t in enumerate(texts):
        n = len(t or "")
        if held and held + n > size:
            yield start, i
            start, held = i, 0
        held += n + 1
    if start < len(texts):
        yield start, len(texts)


def text_slices(
    batches: Iterator[pa.RecordBatch], names: tuple[str, ...] = (), text: str = "text", size: int = SLICE,
) -> Iterator[tuple[list, list[str | None]]]:
    """Yield (keys, texts) of about ``size`` characters each, whole texts only.

    A key is the value of the first column, or a tuple of the columns ``names``.
    """
    for batch in batches:
        held_keys, held, chars = [], [], 0
        for lo in range(0, batch.num_rows, ROWS):
            part = batch.slice(lo, ROWS)
            keys = zip(*(part[n].to_pylist() for n in names), strict=True) if names else part.column(0).to_pylist()
            for key, t in zip(keys, part[text].to_pylist(), strict=True):
                n = len(t or "")
                if held and chars + n > size:
                    yield held_keys, held
                    held_keys, held, chars = [], [], 0
                held_keys.append(key)
                held.append(t)
                chars += n + 1
        if held:
            yield held_keys, held
