"""The bytes of Arrow string and binary arrays, for work on a whole batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PADDING = 8  # zero bytes after the last value, so that reads of up to 8 bytes stay inside


def byte_spans(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of ``values``, and where in them each value starts and ends (a null is empty)."""
    if len(values) == 0:
        return np.zeros(PADDING, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64)
    wide = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = wide.buffers()
    ends = np.frombuffer(offsets, np.int64)[wide.offset:wide.offset + len(wide) + 1]
    stored = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return np.concatenate([stored, np.zeros(PADDING, np.uint8)]), ends[:-1], ends[1:]


def cut(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """Binary array of the ``length`` bytes at each ``start``."""
    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    taken = data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], length)]
    return pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(taken)])
