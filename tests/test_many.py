"""Whole batches of geometries get the results of the checks on single ones."""

from __future__ import annotations

import numpy as np
import pytest

from streetcanopy.functions import kernel, many
from streetcanopy.functions.arrow_geom import rings_to_arrow
from streetcanopy.operators import overlay


def ring(pick: np.random.Generator, corners: int, size: float) -> np.ndarray:
    turn = np.linspace(0, 2 * np.pi, corners + 1)[:-1]
    reach = pick.uniform(0.3, 1, corners) * size
    return kernel.close_ring(np.stack([reach * np.cos(turn), reach * np.sin(turn)], 1) + [385_000, 6_672_000])


def test_faultless_polygons_are_found_without_single_checks():
    pick = np.random.default_rng(3)
    shapes = [None, []]
    for k in range(400):
        shell = ring(pick, pick.integers(3, 15), 40.0)
        if k % 7 == 0:
            shell[[1, 2]] = shell[[2, 1]]
        holes = [ring(pick, 5, pick.choice([4.0, 60.0]))] if k % 5 == 0 else []
        others = [[ring(pick, 6, 20.0) + pick.choice([0.0, 200.0])]] if k % 11 == 0 else []
        shapes.append([[shell[::-1] if k % 2 else shell, *holes], *others])
    sure, areas, edges, ends = many.faultless_polygons(rings_to_arrow(shapes))
    assert not sure[0] and sure[2:].mean() > 0.5
    for k, shape in enumerate(shapes[1:], 1):
        reasons, wanted, area = overlay.tree_side(shape)
        assert sure[k] == (not reasons), (k, reasons)
        if sure[k]:
            assert areas[k] == pytest.approx(area)
            assert sorted(map(tuple, edges[ends[k]:ends[k + 1]])) == sorted(map(tuple, wanted))


def test_only_shapes_that_meet_need_an_exact_sweep():
    square = np.array([[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]], dtype=float)
    moved = [(square, 3.0), (square, 1.0), (square * 0.5, 0.25), (square, 0.5)]
    a = kernel.oriented_edges([[square]])
    others = [kernel.oriented_edges([[shape + [x, 0.25]]]) for shape, x in moved]
    one, two = np.repeat(np.arange(4), 4), np.repeat(np.arange(4), 4)
    meet = overlay._meet(one, np.tile(a, (4, 1)), two, np.vstack(others), np.ones(4, dtype=bool))
    assert meet.tolist() == [False, True, True, True]


def test_outline_of_a_bent_buffer_has_few_edges():
    road = np.cumsum(np.random.default_rng(1).uniform(-30, 60, (6, 2)), 0)
    area, edges, _ = overlay.road_side([road])
    assert len(edges) < 250
    x0, y0, x1, y1 = edges.T
    assert -np.sum((x1 - x0) * (y0 + y1)) / 2 == pytest.approx(area)


def test_many_regions_are_swept_like_single_ones():
    pick = np.random.default_rng(6)
    roads = [[np.cumsum(pick.uniform(-60, 60, (pick.integers(3, 7), 2)), 0) + [385_000, 6_672_000]] for _ in range(60)]
    roads[7] = []
    shapes = [[kernel.line_buffer_pieces(road, 30.0, 8)] for road in roads]
    swept = many.sweep_rings([[[p] for p in pieces] for [pieces] in shapes])
    for road, area, polygons, side in zip(roads, swept.areas(), swept.all_polygons(), overlay.road_sides(roads)):
        wanted, _, line = overlay.road_side(road)
        assert side[0] == (None if wanted is None else pytest.approx(wanted)) and np.array_equal(side[2], line)
        assert area == pytest.approx(wanted or 0.0)
        assert kernel.valid_topology(polygons)[0] == pytest.approx(area) and not kernel.fast_validity(polygons)
        x0, y0, x1, y1 = (side[1] - np.tile([385_000, 6_672_000], 2)).T
        assert -np.sum((x1 - x0) * (y0 + y1)) / 2 == pytest.approx(area)
