"""Unions of the buffers of many small groups of points at once.

All buffers are the same regular polygon, moved. Two of them that overlap cover one
stretch of each other's outline, so a union's area follows from the stretches of
outline that stay bare (Green's theorem), without cutting up any polygon.
"""

from __future__ import annotations

import math

import numpy as np

from streetcanopy.functions import kernel, many

#: Buffers closer to a shared edge or a bare touch than this are left to the exact sweep.
CLOSE = 1e-6


def _covered(d: np.ndarray, corners: np.ndarray, normals: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the outline of a polygon enters and leaves its copy moved by ``d``, in edges from the first corner.

    The third array tells which pairs have exactly one such stretch.
    """
    k = len(corners)
    away = corners[None] - d[:, None]
    step = 2 * math.pi / k
    turn = np.mod(np.arctan2(away[..., 1], away[..., 0]), step) - step / 2
    inside = np.hypot(away[..., 0], away[..., 1]) * np.cos(turn) < reach
    after = np.roll(inside, -1, axis=1)
    enters, leaves = ~inside & after, inside & ~after
    plain = (enters.sum(1) == 1) & (leaves.sum(1) == 1)
    places = []
    for edge, outer, inner in ((enters.argmax(1), 0, 1), (leaves.argmax(1), 1, 0)):
        rows = np.arange(len(d))
        beyond = away[rows, (edge + outer) % k] @ normals.T - reach
        within = away[rows, (edge + inner) % k] @ normals.T - reach
        share = np.divide(beyond, beyond - within, out=np.zeros_like(beyond), where=beyond > 0).max(1)
        places.append(edge + (share if outer == 0 else 1 - share))
    return places[0], places[1], plain


def unions(group: np.ndarray, xy: np.ndarray, n: int, radius: float = 30.0, quad_segs: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Area and number of separate parts of the union of each of ``n`` groups of point buffers."""
    order = np.lexsort((xy[:, 1], xy[:, 0], group))
    group, xy = group[order], xy[order]
    new = np.concatenate([[True], (group[1:] != group[:-1]) | (xy[1:] != xy[:-1]).any(1)])[:len(group)]
    group, xy = group[new], xy[new]
    first = np.searchsorted(group, np.arange(n)).clip(max=max(len(group) - 1, 0))
    local = xy - xy[first[group]]
    k = 4 * quad_segs
    angle = np.arange(k) * (2 * math.pi / k)
    corners = radius * np.column_stack([np.cos(angle), np.sin(angle)])
    normals = np.column_stack([np.cos(angle + math.pi / k), np.sin(angle + math.pi / k)])
    reach, side = radius * math.cos(math.pi / k), 2 * radius * math.sin(math.pi / k)

    part, hard = np.arange(len(xy)), np.zeros(n, dtype=bool)
    links, stretches = [], []
    for a, b in many.near_pairs(group, local - radius, local + radius):
        for some in kernel.cuts(np.ones(len(a), np.int64), 5_000):
            i, j = a[some], b[some]
            d = local[j] - local[i]
            along = d @ normals.T
            gap = along.max(1) - 2 * reach
            # a move along an edge leaves both outlines on one line there
            slides = np.abs(along).min(1) < CLOSE
            hard[group[i[(slides & (gap < CLOSE)) | (np.abs(gap) < CLOSE)]]] = True
            meets = gap < 0
            i, j, d = i[meets], j[meets], d[meets]
            links.append((i, j))
            for at, move in ((i, d), (j, -d)):
                start, end, plain = _covered(move, corners, normals, reach)
                hard[group[at[~plain]]] = True
                stretches.append((at, start, end))
    i, j = (np.concatenate([np.zeros(0, np.int64), *(pair[s] for pair in links)]) for s in (0, 1))
    while len(i):
        before = part.copy()
        np.minimum.at(part, i, part[j])
        np.minimum.at(part, j, part[i])
        part = part[part]
        if (part == before).all():
            break
    parts = np.bincount(group[part == np.arange(len(xy))], minlength=n)

    # the bare stretches of an outline are the gaps between the covered ones
    of, start, end = (np.concatenate([np.zeros(0, t), *(s[c] for s in stretches)]) for c, t in enumerate((np.int64, float, float)))
    wraps, every = end < start, np.arange(len(xy))
    of = np.concatenate([of, of[wraps], every, every])
    start = np.concatenate([start, np.zeros(wraps.sum()), np.zeros(len(xy)), np.full(len(xy), float(k))])
    end = np.concatenate([np.where(wraps, float(k), end), end[wraps], np.zeros(len(xy)), np.full(len(xy), float(k))])
    order = np.lexsort((start, of))
    of, start, end = of[order], start[order], end[order]
    width = k + 1.0
    reached = np.maximum.accumulate(end + of * width) - of * width
    bare = np.nonzero((of[1:] == of[:-1]) & (start[1:] > reached[:-1]))[0]
    of, start, end = of[bare], reached[bare], start[bare + 1]

    def place(s: np.ndarray) -> np.ndarray:
        edge = np.minimum(s.astype(np.int64), k - 1)
        return corners[edge] + (s - edge)[:, None] * (corners[(edge + 1) % k] - corners[edge])

    moved = place(end) - place(start)
    twice = reach * side * (end - start) + local[of, 0] * moved[:, 1] - local[of, 1] * moved[:, 0]
    areas = np.bincount(group[of], twice / 2, n)
    ends = np.searchsorted(group, np.arange(n + 1))
    for g in np.nonzero(hard)[0].tolist():
        sweep = kernel.Sweep([[kernel.point_buffer_ring(x, y, radius, quad_segs)] for x, y in xy[ends[g]:ends[g + 1]]])
        areas[g], parts[g] = sweep.area(), sweep.topology()[0]
    return areas, parts
