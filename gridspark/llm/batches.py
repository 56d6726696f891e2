"""Arrow batches in parts."""
from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that fewer long texts are held as Python strings at a time."""
    return (b.slice(k, rows) for b in batches for k in range(0, b.num_rows, rows))
