"""Hashes of bytes, words and word shingles, computed for whole batches with NumPy.

They depend on the bytes alone, so every process gives the same values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
SHINGLE = 5


def mixed(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of 64-bit keys, a different function for every seed."""
    h = keys.astype(np.uint64) + np.uint64((seed + 1) * _STEP & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for many spans, from running sums of a polynomial."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(_STEP, len(data)), out=sums[1:])
    back = powers(_BACK, len(data) + 1)
    return mixed((sums[end] - sums[start]) * back[start], 1)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` in a row."""
    least, span = values, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - span : width - span + n])


def word_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word: a run of bytes other than ASCII white space.

    The data must begin and end with white space.
    """
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    return np.flatnonzero(blank[:-1] & ~blank[1:]) + 1, np.flatnonzero(~blank[:-1] & blank[1:]) + 1


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and the number of its text, ignoring case."""
    parts = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
    start, end = word_places(data)
    text_end = np.cumsum([len(p) + 1 for p in parts])
    return span_hashes(data, start, end), np.searchsorted(text_end, start, "left")


def shingle_hashes(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of five words within a text, and its text's number.

    A text of fewer words has one shingle of them all.
    """
    if not len(words):
        return words, owner
    sizes = np.bincount(owner)
    padded, whose = words, owner
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    if len(short):
        fill = np.repeat(short, SHINGLE - sizes[short])
        whose = np.concatenate([owner, fill])
        order = np.argsort(whose, kind="stable")
        padded, whose = np.concatenate([words, np.ones(len(fill), np.uint64)])[order], whose[order]
    n = len(padded) - SHINGLE + 1
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        total = total * np.uint64(_STEP) + padded[k : k + n]
    inside = whose[:n] == whose[SHINGLE - 1 :]
    return mixed(total[inside], 2), whose[:n][inside]


def text_slices(batches: Iterator[pa.RecordBatch], most: int = 1_000_000) -> Iterator[tuple[pa.Array, list[str]]]:
    """Identifiers and texts of each batch, about ``most`` characters at a time."""
    for batch in batches:
        start, texts, size = 0, [], 0
        for k, text in enumerate(batch.column(1)):
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= most or k == batch.num_rows - 1:
                yield batch.column(0)[start : k + 1], texts
                start, texts, size = k + 1, [], 0
