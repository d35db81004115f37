"""Lay the texts of an Arrow or pandas batch end to end for numpy, a megabyte at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa

BLOCK_BYTES = 1_000_000
ROWS = 500


def text_blocks(texts: Sequence[bytes], block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slices of ``texts`` that hold about ``block_bytes`` each, and always whole texts."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > block_bytes:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few texts are held as Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
