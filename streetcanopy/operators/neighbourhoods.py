"""Counts and sums over everything within a radius, without a row for each neighbour."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetcanopy.session import ship_package

_FINE = 32
_BLOCK = 20


def disc_sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray, at: np.ndarray, radius: float) -> np.ndarray:
    """Sum of every column of ``weights`` over the places within ``radius`` of places ``at`` (by number).

    Places are sorted into cells of a fine grid. In each grid row the cells wholly inside
    the disc are one range, whose sums are a difference of two running sums. Only places
    in the cells that the circle cuts are compared one by one.
    """
    size = radius / _FINE
    column, row = ((v - v.min()) // size for v in (x, y))
    column, row = column.astype(np.int64) + 1, row.astype(np.int64)
    width = int(column.max()) + 2
    cell = row * width + column
    order = np.argsort(cell, kind="stable")
    xs, ys, ws = x[order], y[order], weights[order]
    running = np.concatenate([np.zeros((1, ws.shape[1])), np.cumsum(ws, 0)])
    first = np.searchsorted(cell[order], np.arange((int(row.max()) + 1) * width + 1))
    px, py, own = x[at] - x.min(), y[at] - y.min(), row[at]
    out = np.zeros((len(at), weights.shape[1]))
    for step in range(-_FINE - 1, _FINE + 2):
        line = own + step
        low = line * size
        far, near = np.maximum(abs(py - low), abs(py - low - size)), np.maximum(np.maximum(low - py, py - low - size), 0)
        use = (line >= 0) & (line <= row.max()) & (near <= radius * (1 + 1e-9))
        if not use.any():
            continue
        outer = np.sqrt(np.maximum((radius * (1 + 1e-9)) ** 2 - near[use] ** 2, 0))
        inner = np.sqrt(np.maximum((radius * (1 - 1e-9)) ** 2 - far[use] ** 2, 0))
        middle, base = px[use], line[use] * width
        left, right = ((middle + s * outer) // size + 1 for s in (-1, 1))
        start, stop = np.ceil((middle - inner) / size) + 1, np.floor((middle + inner) / size) + 1
        none = (far[use] >= radius) | (start >= stop)
        start, stop = np.where(none, right + 1, start), np.where(none, right + 1, stop)
        a, b, c, d = (first[base + np.clip(v, 0, width - 1).astype(np.int64)] for v in (left, start, stop, right + 1))
        out[use] += running[c] - running[b]
        who = np.flatnonzero(use)
        for begin, end in ((a, b), (c, d)):
            count = np.maximum(end - begin, 0)
            whose = np.repeat(who, count)
            place = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
            hit = np.hypot(xs[place] - x[at[whose]], ys[place] - y[at[whose]]) <= radius
            for k in range(weights.shape[1]):
                out[:, k] += np.bincount(whose[hit], ws[place[hit], k], len(at))
    return out


def neighbourhood_sums(places: DataFrame, radius: float) -> DataFrame:
    """``cx, cy, n_near, near_sum`` for each distinct place of ``places(cx, cy, value)``, itself included.

    Rows at one place are summed before they are dealt out, by square blocks of twenty
    radii with a border of one. So a task holds the distinct places of one block.
    """
    ship_package(places.sparkSession)
    side = _BLOCK * radius

    def blocks(v: str) -> F.Column:
        return F.sequence(F.floor((F.col(v) - radius) / side), F.floor((F.col(v) + radius) / side))

    sums = places.groupBy("cx", "cy").agg(F.count("*").cast("double").alias("n"), F.sum("value").alias("total"))
    dealt = sums.withColumn("bx", F.explode(blocks("cx"))).withColumn("by", F.explode(blocks("cy")))

    def add_up(key: tuple, block: pa.Table) -> pa.Table:
        x, y, n, total = (block[c].to_numpy() for c in ("cx", "cy", "n", "total"))
        home = np.flatnonzero((np.floor(x / side) == key[0].as_py()) & (np.floor(y / side) == key[1].as_py()))
        found = disc_sums(x, y, np.stack([n, total], 1), home, radius) if len(home) else np.zeros((0, 2))
        return pa.table({"cx": x[home], "cy": y[home], "n_near": np.rint(found[:, 0]).astype(np.int64), "near_sum": found[:, 1]})

    return dealt.groupBy("bx", "by").applyInArrow(add_up, "cx double, cy double, n_near long, near_sum double")
