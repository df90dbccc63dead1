"""Runs of letters in whole texts, found for a batch of texts at once on their bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
_ASCII = ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122))
_ASCII_OR_HIGH = _ASCII | (_BYTES >= 128)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_LEAD_C0_FF = 0xC3


def any_script(data: np.ndarray) -> np.ndarray:
    """ASCII letters and everything beyond ASCII."""
    return _ASCII_OR_HIGH[data]


def latin(data: np.ndarray) -> np.ndarray:
    """ASCII letters and the code points U+00C0 to U+00FF, which UTF-8 starts with one byte value."""
    lead = data == _LEAD_C0_FF
    inside = _ASCII[data] | lead
    inside[1:] |= lead[:-1]
    return inside


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = 24_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def letter_runs(texts: pa.Array, inside: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All runs as ``(text number, run number)`` and the distinct runs, A-Z in lower case.

    A run never crosses from one text into the next. A null text has none.
    """
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    _, at, stored = column.buffers()
    limits = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    size = int(limits[-1] - limits[0])
    if not size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), pa.array([], pa.string())
    data = np.frombuffer(stored, np.uint8)[limits[0] : limits[-1]]
    mask = inside(data)
    cut = np.zeros(size + 1, bool)
    cut[limits - limits[0]] = True
    first, last = mask & cut[:-1], mask & cut[1:]
    first[1:] |= mask[1:] & ~mask[:-1]
    last[:-1] |= mask[:-1] & ~mask[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    places = np.concatenate([[0], np.cumsum(ends - starts)])
    runs = pa.Array.from_buffers(
        pa.large_string(), len(starts), [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(_LOWER[data[mask]])]
    ).dictionary_encode()
    owner = np.searchsorted(limits[1:] - limits[0], starts, "right")
    return owner, runs.indices.to_numpy().astype(np.int64), runs.dictionary.cast(pa.string())
