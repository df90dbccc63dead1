"""Checks and outlines of many simple geometries at once, over the flat vertices of an Arrow batch.

Most trees have no fault and most roads are one straight line. Both are settled here
for a whole batch; :mod:`streetcanopy.functions.kernel` looks at the others one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from streetcanopy.functions import kernel
from streetcanopy.functions.kernel import EDGE_PAIRS, cuts, spread


def near_pairs(group: np.ndarray, low: np.ndarray, high: np.ndarray, tol: float = 1e-9) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of boxes of the same group that overlap or touch, each pair once, in slices.

    ``low`` and ``high`` hold the boxes' corners as rows of x and y.
    """
    if len(group) < 2:
        return
    # groups lie side by side on one axis, so that one search finds where each box's range ends
    width = float((high[:, 0].max() - low[:, 0].min()) + 1.0)
    start = low[:, 0] - low[:, 0].min() + group * width
    order = np.argsort(start, kind="stable")
    start, g = start[order], group[order]
    end = start + (high[:, 0] - low[:, 0])[order] + tol + 1e-15 * (start[-1] + width)
    counts = np.searchsorted(start, end, side="right") - np.arange(len(start)) - 1
    for part in cuts(counts, EDGE_PAIRS):
        b, a = spread(np.arange(part.start, part.stop) + 1, counts[part])
        a = a + part.start
        same = g[a] == g[b]
        a, b = order[a[same]], order[b[same]]
        meet = (low[a] <= high[b] + tol).all(1) & (low[b] <= high[a] + tol).all(1)
        yield a[meet], b[meet]


def _inside(x: np.ndarray, y: np.ndarray, ring: np.ndarray, edges: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each point lies in the ring of that number."""
    at, owner = spread(starts[ring], counts[ring])
    x0, y0, x1, y1 = edges[at].T
    px, py = x[owner], y[owner]
    spans = (y0 > py) != (y1 > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        right = x0 + (py - y0) * (x1 - x0) / (y1 - y0) > px
    return np.bincount(owner, spans & right, len(ring)) % 2 == 1


def faultless_polygons(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which rows of an ``array<array<array<xy>>>`` column surely hold a valid polygon, and their areas and edges.

    Returns a mask, the areas, the edges of all rows with shells counter-clockwise and
    holes clockwise, and where each row's edges begin (with the end at last). Rows whose
    edges touch anywhere, or whose rings are not nested as stored, are left to the exact check.
    """
    n = len(column)
    parts = column.offsets.to_numpy().astype(np.int64)
    rings = column.values.offsets.to_numpy().astype(np.int64) if len(column.values) else np.zeros(1, np.int64)
    third = column.values.values
    points = third.offsets.to_numpy().astype(np.int64) if len(third) else np.zeros(1, np.int64)
    sure = column.is_valid().to_numpy(zero_copy_only=False).copy()
    part, row_of_part = spread(parts[:-1], np.diff(parts))
    ring, part_of_ring = spread(rings[part], rings[part + 1] - rings[part])
    row, size = row_of_part[part_of_ring], points[ring + 1] - points[ring]
    if not len(ring):
        return sure, np.zeros(n), np.empty((0, 4)), np.zeros(n + 1, np.int64)
    is_shell = ring == rings[part][part_of_ring]
    xs, ys = third.values.flatten()
    xy = np.column_stack([xs.to_numpy(zero_copy_only=False), ys.to_numpy(zero_copy_only=False)]).astype(float)
    sure[row[size < 4]] = False
    full = size > 0
    first, last = points[ring[full]], points[ring[full] + 1] - 1
    sure[row[full][(xy[first] != xy[last]).any(1)]] = False

    at, of = spread(points[ring], np.maximum(size - 1, 0))
    edges = np.hstack([xy[at], xy[at + 1]])
    sure[row[of[~np.isfinite(edges).all(1)]]] = False
    real = (edges[:, :2] != edges[:, 2:]).any(1)
    edges, of = edges[real], of[real]
    count = np.bincount(of, minlength=len(ring))
    begin = np.cumsum(count) - count
    sure[row[count < 3]] = False
    ends = np.concatenate([[0], np.cumsum(np.bincount(row[of], minlength=n))]).astype(np.int64)
    if not len(edges):
        return sure, np.zeros(n), edges, ends
    keep = sure[row[of]]

    # coordinates near the origin, as products of northings would cost precision
    corner = edges[np.minimum(ends[:-1], len(edges) - 1), :2][row[of]]
    local = edges - np.hstack([corner, corner])
    begin_of = np.minimum(begin, len(edges) - 1)
    base = local[begin_of, :2][of]
    x0, y0, x1, y1 = (local - np.hstack([base, base])).T
    twice = np.bincount(of, x0 * y1 - x1 * y0, len(ring))
    area = np.abs(twice) / 2
    low, high = np.minimum(local[:, :2], local[:, 2:]), np.maximum(local[:, :2], local[:, 2:])
    span = np.zeros((len(ring), 2))
    some = np.nonzero(count)[0]
    span[some] = np.maximum.reduceat(high, begin[some]) - np.minimum.reduceat(low, begin[some])
    sure[row[area <= 1e-12 * (1 + span[:, 0] * span[:, 1])]] = False

    # edges that fold back onto the one before
    follow = np.where(np.arange(len(edges)) + 1 < (begin + count)[of], np.arange(len(edges)) + 1, begin[of])
    step = local[:, 2:] - local[:, :2]
    onward = step[follow]
    cross, dot = step[:, 0] * onward[:, 1] - step[:, 1] * onward[:, 0], (step * onward).sum(1)
    fold = (np.abs(cross) <= 1e-12 * np.hypot(*step.T) * np.hypot(*onward.T)) & (dot < 0)
    sure[row[of[fold]]] = False

    kept = np.nonzero(keep)[0]
    for a, b in near_pairs(row[of[kept]], low[kept], high[kept]):
        a, b = kept[a], kept[b]
        apart = (follow[a] != b) & (follow[b] != a)
        a, b = a[apart], b[apart]
        sure[row[of[a[kernel.contacts(local[a], local[b])]]]] = False

    # a hole lies in its shell, and no other ring in any ring
    per_row = np.bincount(row, minlength=n)
    sure &= per_row <= 64
    several = np.nonzero((per_row[row] > 1) & sure[row])[0]
    start = np.cumsum(per_row) - per_row
    other, inner = spread(start[row[several]], per_row[row[several]])
    inner = several[inner]
    inner, other = inner[inner != other], other[inner != other]
    vertex = local[begin_of[inner]]
    holds = _inside(vertex[:, 0], vertex[:, 1], other, local, begin, count)
    wanted = (part_of_ring[inner] == part_of_ring[other]) & is_shell[other]
    sure[row[inner[holds != wanted]]] = False

    back = (is_shell == (twice < 0))[of]
    edges[back] = edges[back][:, [2, 3, 0, 1]]
    return sure, np.bincount(row, np.where(is_shell, area, -area), n), edges, ends


def stored_sizes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Area (holes subtracted) and number of parts of each row of valid polygons, as they are stored; 0 for null."""
    n = len(column)
    parts = column.offsets.to_numpy().astype(np.int64)
    rings = column.values.offsets.to_numpy().astype(np.int64) if len(column.values) else np.zeros(1, np.int64)
    third = column.values.values
    points = third.offsets.to_numpy().astype(np.int64) if len(third) else np.zeros(1, np.int64)
    part, row = spread(parts[:-1], np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(parts), 0))
    ring, owner = spread(rings[part], rings[part + 1] - rings[part])
    size = points[ring + 1] - points[ring]
    at, of = spread(points[ring], size)
    xs, ys = third.values.flatten()
    xy = np.column_stack([xs.to_numpy(zero_copy_only=False), ys.to_numpy(zero_copy_only=False)]).astype(float)
    start = points[ring][of]
    (x0, y0), (x1, y1) = (xy[at] - xy[start]).T, (xy[np.where(at + 1 < start + size[of], at + 1, start)] - xy[start]).T
    area = np.abs(np.bincount(of, x0 * y1 - x1 * y0, len(ring))) / 2
    signed = np.where(ring == rings[part][owner], area, -area)
    return np.bincount(row[owner], signed, n), np.bincount(row[rings[part + 1] > rings[part]], minlength=n)


class Sweeps(kernel.Sweep):
    """The slab decompositions of many regions at once, each swept by itself.

    ``edges`` are rows of x0, y0, x1, y1. ``region`` numbers the region that an edge belongs
    to, from 0 to ``n - 1``; ``group`` the rings that are read together with the even-odd
    rule. A region is the union of its groups.
    """

    def __init__(self, edges: np.ndarray, region: np.ndarray, group: np.ndarray, n: int):
        self.n, self.n_classes, self.empty = n, 1, True
        self.origins = np.full((n, 2), np.inf)
        np.minimum.at(self.origins, region, np.minimum(edges[:, :2], edges[:, 2:]))
        edges = edges - np.tile(self.origins[region], 2)
        upright = edges[:, 0] == edges[:, 2]
        x_wall, r_wall = edges[upright, 0], region[upright]
        edges, region, group = edges[~upright], region[~upright], group[~upright]
        m = len(edges)
        if not m:
            return
        self.empty = False
        x0, y0, x1, y1 = edges.T
        xs, rs = [x0, x1, x_wall], [region, region, r_wall]
        for a, b in near_pairs(region, np.minimum(edges[:, :2], edges[:, 2:]), np.maximum(edges[:, :2], edges[:, 2:]), 0.0):
            a, b = np.minimum(a, b), np.maximum(a, b)
            (ax, ay), (bx, by) = edges[a, 2:].T - edges[a, :2].T, edges[b, 2:].T - edges[b, :2].T
            gx, gy, across = x0[b] - x0[a], y0[b] - y0[a], ax * by - ay * bx
            with np.errstate(divide="ignore", invalid="ignore"):
                t, u = (gx * by - gy * bx) / across, (gx * ay - gy * ax) / across
            hit = (across != 0) & (t >= -1e-12) & (t <= 1 + 1e-12) & (u >= -1e-12) & (u <= 1 + 1e-12)
            xs.append((x0[a] + t * ax)[hit])
            rs.append(region[a[hit]])
        x, r = np.concatenate(xs), np.concatenate(rs)
        order = np.lexsort((x, r))
        x, r = x[order], r[order]
        # the slab between the last boundary of a region and the first of the next holds no edge
        new = np.r_[True, (np.diff(r) != 0) | (np.diff(x) > 1e-9)]
        boundary = np.empty(len(order), dtype=np.int64)
        boundary[order] = np.cumsum(new) - 1
        self.region, self.xa, self.xb = r[new], x[new][:-1], x[new][1:]
        self.wall = np.zeros(len(self.region), dtype=bool)
        self.wall[boundary[2 * m:2 * m + len(x_wall)]] = True
        first, last = np.minimum(boundary[:m], boundary[m:2 * m]), np.maximum(boundary[:m], boundary[m:2 * m])
        self._cover(*spread(first, last - first), x0, y0, (y1 - y0) / (x1 - x0), group, np.zeros(m, dtype=np.int64))

    def areas(self) -> np.ndarray:
        """The area of each region."""
        if self.empty:
            return np.zeros(self.n)
        k = np.nonzero(self.inside)[0]
        s = self.s[k]
        return np.bincount(self.region[s], (self.ym[k + 1] - self.ym[k]) * (self.xb - self.xa)[s], self.n)

    def outline_edges(self) -> list[np.ndarray]:
        """The boundary edges of each region, as ``trapezoid_edges`` gives them for one."""
        if self.empty:
            return [np.empty((0, 4))] * self.n
        sides, slab = self._sides()
        owner = self.region[slab]
        order = np.argsort(owner, kind="stable")
        ends = np.cumsum(np.bincount(owner, minlength=self.n))
        return np.split((sides + np.tile(self.origins[owner], 2))[order], ends[:-1])

    def all_polygons(self) -> list[list[list[np.ndarray]]]:
        """Each region as valid polygons, as ``polygons`` gives them for one."""
        rings: list[list[np.ndarray]] = [[] for _ in range(self.n)]
        for ring, boundary in [] if self.empty else self._rings():
            owner = self.region[boundary]
            rings[owner].append(ring + self.origins[owner])
        return [kernel._nested(r) for r in rings]


def sweep_rings(regions: list[list[list[np.ndarray]]]) -> Sweeps:
    """Sweep many regions, each given as groups of closed rings."""
    rings, region, group = [], [], []
    for i, groups in enumerate(regions):
        for g in groups:
            rings += g
            region += [i] * len(g)
            group += [group[-1] + 1 if group else 0] * len(g)
    sizes = np.array([len(r) for r in rings], dtype=np.int64)
    xy = np.concatenate(rings) if rings else np.empty((0, 2))
    at, owner = spread(np.cumsum(sizes) - sizes, np.maximum(sizes - 1, 0))
    return Sweeps(np.hstack([xy[at], xy[at + 1]]), np.array(region, dtype=np.int64)[owner], np.array(group, dtype=np.int64)[owner], len(regions))


def straight_buffers(column: pa.Array, radius: float, quad_segs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buffers of the rows of an ``array<array<xy>>`` column that are one line between two points.

    Returns the numbers of those rows, and for each its buffer's area, the outline
    counter-clockwise as rows of x and y, and the line as x0, y0, x1, y1.
    """
    parts = column.offsets.to_numpy().astype(np.int64)
    points = column.values.offsets.to_numpy().astype(np.int64) if len(column.values) else np.zeros(1, np.int64)
    rows = np.nonzero(column.is_valid().to_numpy(zero_copy_only=False) & (np.diff(parts) == 1))[0]
    rows = rows[points[parts[rows] + 1] - points[parts[rows]] == 2]
    xs, ys = column.values.values.flatten()
    xy = np.column_stack([xs.to_numpy(zero_copy_only=False), ys.to_numpy(zero_copy_only=False)]).astype(float)
    first = points[parts[rows]]
    line = np.hstack([xy[first], xy[first + 1]]) if len(rows) else np.empty((0, 4))
    true = (line[:, :2] != line[:, 2:]).any(1)
    rows, line = rows[true], line[true]
    length = np.hypot(line[:, 2] - line[:, 0], line[:, 3] - line[:, 1])
    return rows, kernel.straight_buffer_area(length, radius, quad_segs), straight_outlines(line, radius, quad_segs), line


def straight_outlines(line: np.ndarray, radius: float, quad_segs: int) -> np.ndarray:
    """Buffer outlines, counter-clockwise and closed, of lines given as rows of x0, y0, x1, y1."""
    turn = np.arctan2(line[:, 3] - line[:, 1], line[:, 2] - line[:, 0])[:, None]
    steps, right, left = np.arange(2 * quad_segs + 1), turn - np.pi / 2, turn + np.pi / 2
    angle = np.hstack([a + (b - a) * steps / (2 * quad_segs) for a, b in ((right, left), (left, turn + 3 * np.pi / 2))])
    ends = np.repeat(line.reshape(-1, 2, 2)[:, ::-1], len(steps), axis=1)
    ring = ends + radius * np.stack([np.cos(angle), np.sin(angle)], 2)
    return np.concatenate([ring, ring[:, :1]], 1)
