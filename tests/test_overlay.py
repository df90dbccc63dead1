"""Overlap areas of very large polygons in bounded memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from streetcanopy.functions import kernel
from streetcanopy.operators import overlay


def regions(tree: np.ndarray, roads: list[np.ndarray]) -> pa.RecordBatch:
    sides = [overlay.road_side([road]) for road in roads]
    edges = kernel.oriented_edges([[tree]]).ravel()
    columns = {
        "road": pa.array(range(len(roads))),
        "bedges": pa.array([s[1].ravel() for s in sides]),
        "tedges": pa.array([edges] * len(roads)),
        "csegs": pa.array([s[2].ravel() for s in sides]),
    }
    return pa.RecordBatch.from_pydict(columns)


def test_large_polygon_meets_many_roads_in_little_memory():
    turn = np.linspace(0, 2 * np.pi, 20_001)
    circle = np.stack([np.cos(turn), np.sin(turn)], 1) * 1000 + [385_000, 6_672_000]
    circle[-1] = circle[0]
    starts = np.random.default_rng(2).uniform(-1500, 1500, (250, 2)) + [385_000, 6_672_000]
    roads = [np.stack([s, s + [80, 40]]) for s in starts]
    batch = regions(circle, roads)
    tracemalloc.start()
    found = overlay._pair_batch(batch, 30.0, 8, ["road"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5e9
    far = [np.hypot(*(r.mean(0) - [385_000, 6_672_000])) for r in roads]
    whole = overlay.road_side([roads[0]])[0]
    for area, meets, d in zip(found["overlap_area"].to_pylist(), found["meets"].to_pylist(), far):
        if d < 900:
            assert meets and area == pytest.approx(whole)
        elif d > 1100:
            assert not meets and area == 0
        else:
            assert 0 <= area <= whole * (1 + 1e-9)


def test_slices_give_the_same_areas():
    pick = np.random.default_rng(4)
    star = pick.uniform(20, 60, 40)[:, None] * np.stack([np.cos(a := np.linspace(0, 2 * np.pi, 41)[:-1]), np.sin(a)], 1)
    star = np.vstack([star, star[:1]])
    roads = [np.cumsum(pick.uniform(-30, 40, (4, 2)), 0) for _ in range(30)]
    batch = regions(star, roads)
    ia, ea, _ = overlay._edges_by_row(batch["bedges"], 30)
    ib, eb, _ = overlay._edges_by_row(batch["tedges"], 30)
    whole = kernel.overlap_areas_oriented(ia, ea, ib, eb, 30)
    assert np.allclose(overlay._in_slices(kernel.overlap_areas_oriented, np.add, 0.0, ia, ea, ib, eb, 30, most=500), whole)
    assert np.allclose(overlay._overlap_areas(ia, ea, ib, eb, 30), whole)
    exact = [kernel.Sweep([], [0, 1], edges=[ea[ia == k], eb[ib == k]]).area() for k in range(30)]
    assert np.allclose(whole, exact, atol=1e-6)


def test_buffers_of_straight_roads_are_drawn_where_they_are_needed():
    starts = np.random.default_rng(8).uniform(-60, 60, (40, 2)) + [385_000, 6_672_000]
    tree = np.array([(0, 0), (25, 0), (25, 10), (0, 10), (0, 0)]) + [385_000, 6_672_000]
    batch = regions(tree, [np.stack([s, s + [40, 15]]) for s in starts])
    bare = batch.set_column(1, "bedges", pa.array([[]] * 40, pa.list_(pa.float64())))
    wanted, found = (overlay._pair_batch(b, 30.0, 8, ["road"]) for b in (batch, bare))
    assert found["meets"].to_pylist() == wanted["meets"].to_pylist() and 0 < sum(found["meets"].to_pylist()) < 40
    assert found["overlap_area"].to_pylist() == pytest.approx(wanted["overlap_area"].to_pylist())
