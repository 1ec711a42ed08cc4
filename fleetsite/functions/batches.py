"""Helpers for processing Arrow batches in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def slice_batch(batch: Batch, sizes: pa.Array, max_size: int) -> Iterator[Batch]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``. An oversized row gets its own slice."""
    offsets = np.append(0, sizes.fill_null(0).to_numpy().cumsum(dtype=np.int64))
    start = 0
    while start < len(batch):
        end = max(
            int(offsets.searchsorted(offsets[start] + max_size, "right")) - 1, start + 1
        )
        yield batch.slice(start, end - start)
        start = end
