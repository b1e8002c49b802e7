"""Arrow batches of texts as numpy arrays, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text handled at once; numpy needs some tens of bytes of memory for each byte of it.
SLICE_BYTES = 1_000_000


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``size`` items (bytes of a
    text, elements of a list); a longer row stands alone, whole."""
    if not batch.num_rows:
        return
    ends = np.frombuffer(batch.column(column).buffers()[1], np.int32)
    ends = ends[batch.column(column).offset:][:batch.num_rows + 1].astype(np.int64)
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end
    # Workers outlive their tasks: what they keep for later is missing to the next step.
    pa.default_memory_pool().release_unused()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (one more for the end)."""
    column = column.fill_null("") if column.null_count else column
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:][:len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]
