"""Planar geometry kernel: areas, buffers and validity on hand-built shapes."""

from __future__ import annotations

import math

import numpy as np

from streetcanopy.functions import kernel as K


def region_area(groups, classes=None):
    return K.Sweep(groups, classes).area()


def square(x0, y0, s, ccw=True):
    r = np.array([[x0, y0], [x0 + s, y0], [x0 + s, y0 + s], [x0, y0 + s], [x0, y0]], dtype=float)
    return r if ccw else r[::-1]


def test_signed_area_follows_orientation():
    assert K.signed_area(square(0, 0, 2)) == 4.0
    assert K.signed_area(square(0, 0, 2, ccw=False)) == -4.0


def test_even_odd_area_of_shell_with_hole_any_orientation():
    shell, hole = square(0, 0, 10), square(2, 2, 3)
    for h in (hole, hole[::-1]):
        assert math.isclose(K.even_odd_area([shell, h]), 91.0, rel_tol=1e-12)


def test_union_of_overlapping_squares_counts_overlap_once():
    a, b = square(0, 0, 2), square(1, 1, 2)
    assert math.isclose(region_area([[a], [b]]), 7.0, rel_tol=1e-12)


def test_intersection_area_uses_classes():
    a, b = square(0, 0, 2), square(1, 1, 2)
    assert math.isclose(region_area([[a], [b]], classes=[0, 1]), 1.0, rel_tol=1e-12)


def test_point_buffer_ring_is_regular_polygon():
    ring = K.point_buffer_ring(5.0, -3.0, 30.0, 16)
    assert len(ring) == 65
    n = 64
    assert math.isclose(abs(K.signed_area(ring)), 0.5 * n * 900 * math.sin(2 * math.pi / n), rel_tol=1e-12)


def test_straight_line_buffer_pieces_match_closed_form():
    line = np.array([[0.0, 0.0], [100.0, 0.0]])
    pieces = K.line_buffer_pieces([line], 30.0, 8)
    area = region_area([[p] for p in pieces])
    assert math.isclose(area, K.straight_buffer_area(100.0, 30.0, 8), rel_tol=1e-9)


def test_validity_reasons():
    bow_tie = np.array([[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]], dtype=float)
    flat = np.array([[0, 0], [1, 0], [2, 0], [0, 0]], dtype=float)
    assert K.fast_validity([[square(0, 0, 1)]]) == {}
    assert K.fast_validity([[square(0, 0, 1, ccw=False)]]) == {}
    assert "self_crossing" in K.fast_validity([[bow_tie]])
    assert "collapsed" in K.fast_validity([[flat]])
    assert "overlapping_parts" in K.fast_validity([[square(0, 0, 2)], [square(1, 1, 2)]])
    assert "ring_crossing" in K.fast_validity([[square(0, 0, 1), square(5, 5, 1)]])


def test_rebuilt_shapes_are_valid_and_cover_the_odd_ground():
    bow_tie = np.array([[0, 0], [10, 10], [10, 0], [0, 10], [0, 0]], dtype=float)
    touching = np.array([[0, 5], [5, 2], [5, 8], [0, 5]], dtype=float)
    big = square(0, 0, 10)
    shapes = [
        ([[bow_tie]], 50.0, [1, 1]),
        ([[big], [square(5, 5, 10)]], 150.0, [1, 1]),
        ([[big, square(5, 2, 8)]], 84.0, [1, 1]),
        ([[big, big]], 0.0, []),
        ([[big, touching]], 85.0, [2]),
        ([[big, square(2, 2, 3)], [square(3, 3, 1)]], 92.0, [1, 2]),
    ]
    for shape, area, rings in shapes:
        found = K.rebuilt(shape)
        assert math.isclose(K.valid_topology(found)[0], area, abs_tol=1e-9)
        assert [len(part) for part in found] == rings
        assert not K.fast_validity(found)


def test_random_shapes_are_rebuilt_valid():
    rng = np.random.default_rng(4)
    for k in range(120):
        shape = []
        for _ in range(rng.integers(1, 3)):
            free, grid = rng.random((rng.integers(4, 10), 2)) * 300 + [4e5, 7e6], rng.integers(0, 6, (rng.integers(4, 10), 2))
            shape.append([K.close_ring(grid if k % 2 else free)])
        found, region = K.rebuilt(shape), K.Sweep([[r for part in shape for r in part]])
        assert math.isclose(K.valid_topology(found)[0], region.area(), rel_tol=1e-6, abs_tol=1e-6)
        assert len(found) == region.topology()[0]
        assert not K.fast_validity(found)


def test_jenks_on_bins_splits_obvious_groups():
    from streetcanopy.plans.classes import jenks_on_bins

    vals = [1.0, 1.1, 1.2, 5.0, 5.1, 9.0, 9.2, 9.3]
    n = np.ones(len(vals))
    s = np.array(vals)
    ends = jenks_on_bins(n, s, s * s, 3)
    assert ends == [2, 4, 7]


def test_holes_that_cross_fill_or_overlap_are_invalid():
    shell = square(0, 0, 10)
    invalid = {
        "crosses the shell": [shell, square(8, 2, 5)],
        "equals the shell": [shell, shell],
        "overlaps another hole": [shell, square(2, 2, 3), square(4, 4, 3)],
    }
    for name, rings in invalid.items():
        assert "ring_crossing" in K.fast_validity([rings]), name
    assert not K.fast_validity([[shell, square(2, 2, 2), square(4, 4, 2)]])
    assert not K.fast_validity([[shell, square(1, 1, 2), square(5, 5, 2)]])
