"""Arrow batches in pieces that keep a Python worker's memory small."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Python objects made of a piece take many times this size.
PIECE_BYTES = 1 << 20


def pieces(batches: Iterable[pa.RecordBatch], size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches`` in order, in pieces of about ``size`` bytes and at least one row."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
