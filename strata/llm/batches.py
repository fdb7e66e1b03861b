"""Arrow batches of texts, cut to a size that a Python worker can hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_batches(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts in each stay small enough to work on at once."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        group, start = sizes // most_bytes, 0
        for stop in [*(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]:
            if stop > start:
                yield batch.slice(start, stop - start)
            start = stop
