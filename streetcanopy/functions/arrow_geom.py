"""Turn Arrow batches of geometry arrays into NumPy rings, row by row.

Used inside ``mapInArrow`` tasks.  The nested list offsets are read once
per batch, so vertex data is sliced out of flat NumPy arrays instead of
being converted one Python object at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def _xy(values: pa.Array) -> np.ndarray:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    xs, ys = values.flatten()
    return np.column_stack([xs.to_numpy(zero_copy_only=False), ys.to_numpy(zero_copy_only=False)]).astype(float)


def _as_array(col) -> pa.Array:
    return col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col


def line_parts(col) -> list[list[np.ndarray] | None]:
    """``array<array<xy>>`` column → per row a list of (n, 2) vertex arrays (None when null)."""
    arr = _as_array(col)
    off1 = arr.offsets.to_numpy()
    inner = arr.values
    off2 = inner.offsets.to_numpy()
    xy = _xy(inner.values)
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    out: list[list[np.ndarray] | None] = []
    for i in range(len(arr)):
        if not valid[i]:
            out.append(None)
            continue
        out.append([xy[off2[j]:off2[j + 1]] for j in range(off1[i], off1[i + 1])])
    return out


def polygon_parts(col) -> list[list[list[np.ndarray]] | None]:
    """``array<array<array<xy>>>`` column → per row parts of rings (None when null)."""
    arr = _as_array(col)
    off1 = arr.offsets.to_numpy()
    l2 = arr.values
    off2 = l2.offsets.to_numpy()
    l3 = l2.values
    off3 = l3.offsets.to_numpy()
    xy = _xy(l3.values)
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    out: list[list[list[np.ndarray]] | None] = []
    for i in range(len(arr)):
        if not valid[i]:
            out.append(None)
            continue
        parts = []
        for p in range(off1[i], off1[i + 1]):
            parts.append([xy[off3[r]:off3[r + 1]] for r in range(off2[p], off2[p + 1])])
        out.append(parts)
    return out


def points_of(col) -> list[np.ndarray | None]:
    """``array<xy>`` column → per row an (n, 2) array (None when null)."""
    arr = _as_array(col)
    off = arr.offsets.to_numpy()
    xy = _xy(arr.values)
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    return [xy[off[i]:off[i + 1]] if valid[i] else None for i in range(len(arr))]


def rings_to_arrow(rows: list[list[list[np.ndarray]] | None]) -> pa.Array:
    """Per-row parts of rings → ``array<array<array<xy>>>`` Arrow array."""
    shapes = [parts or [] for parts in rows]
    levels = [shapes, [part for parts in shapes for part in parts]]
    levels.append([np.asarray(ring, dtype=float).reshape(-1, 2) for part in levels[1] for ring in part])
    xy = np.concatenate(levels[2]) if levels[2] else np.empty((0, 2))
    found: pa.Array = pa.StructArray.from_arrays([pa.array(xy[:, 0]), pa.array(xy[:, 1])], names=["x", "y"])
    for level in reversed(levels):
        ends = np.cumsum([0, *map(len, level)]).astype(np.int32)
        missing = pa.array([parts is None for parts in rows], pa.bool_()) if level is shapes else None
        found = pa.ListArray.from_arrays(pa.array(ends), found, mask=missing)
    return found
