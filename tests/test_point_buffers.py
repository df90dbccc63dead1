"""Unions of point buffers, against the sweep of their outlines."""

from __future__ import annotations

import numpy as np
import pytest

from streetcanopy.functions import kernel, point_buffers


def swept(points):
    sweep = kernel.Sweep([[kernel.point_buffer_ring(x, y, 30.0, 16)] for x, y in points])
    return sweep.area(), sweep.topology()[0]


def test_unions_equal_the_sweep_of_all_outlines():
    pick = np.random.default_rng(3)
    groups = [pick.uniform(0, width, (n, 2)) + [350_000, 6_800_000] for n in (1, 2, 3, 7, 20) for width in (5, 40, 150) for _ in range(4)]
    step = 30 * np.array([np.cos(np.pi / 64), np.sin(np.pi / 64)])
    groups += [np.zeros((3, 2)), np.array([[0, 0], 2 * np.cos(np.pi / 64) * step]), np.array([[0, 0], [-step[1], step[0]]]), np.array([[0.0, 0], [60, 0]])]
    group = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    areas, parts = point_buffers.unions(group, np.vstack(groups), len(groups))
    want = [swept(np.unique(g, axis=0)) for g in groups]
    assert areas == pytest.approx([a for a, _ in want], rel=1e-9)
    assert parts.tolist() == [p for _, p in want]


def test_most_groups_need_no_sweep(monkeypatch):
    points = np.random.default_rng(5).uniform(0, 60, (4_000, 2))
    monkeypatch.setattr(kernel, "Sweep", None)
    areas, parts = point_buffers.unions(np.repeat(np.arange(1_000), 4), points, 1_000)
    assert (areas > 2_800).all() and parts.min() == 1
