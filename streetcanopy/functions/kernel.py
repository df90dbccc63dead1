"""Exact planar area work for small groups of polygons, in NumPy.

This module runs inside Spark tasks (``mapInArrow`` / ``applyInPandas``) on
one pair or one small group at a time; Spark does the partitioning, joining
and aggregation around it.

The central routine is a *slab sweep*.  Cut the plane at every vertex x and
every x where two edges cross.  Inside one slab no edges cross, so the
set covered by any Boolean combination of the polygons is a stack of
trapezoids and its vertical cross-section length is linear in x: the area is
exactly Σ width × (cross-section length at the slab's middle).

Regions are described as *groups* of closed rings read with the even-odd
rule, each group belonging to a *class*.  A point is covered when, for every
class, at least one group of that class holds it an odd number of times.
That covers everything the library needs:

* area of a polygon, and of an invalid polygon repaired by the even-odd rule;
* intersection area of a road buffer (a union of convex pieces) with a tree;
* area of a union of trees, or of trees clipped to a square cell;
* connected parts and holes of such regions (from the slab trapezoids).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np

Ring = np.ndarray  # (n, 2) float array, closed (first vertex repeated at the end)
Group = Sequence[Ring]

#: Pairs of edges that a task compares at a time; their arrays then fit the processor cache.
EDGE_PAIRS = 100_000


# ---------------------------------------------------------------------------
# Ring helpers
# ---------------------------------------------------------------------------

def close_ring(r: np.ndarray) -> np.ndarray:
    r = np.asarray(r, dtype=float).reshape(-1, 2)
    if len(r) and (r[0, 0] != r[-1, 0] or r[0, 1] != r[-1, 1]):
        r = np.vstack([r, r[:1]])
    return r


def dedupe_consecutive(r: np.ndarray) -> np.ndarray:
    if len(r) < 2:
        return r
    keep = np.ones(len(r), dtype=bool)
    keep[1:] = np.any(r[1:] != r[:-1], axis=1)
    return r[keep]


def signed_area(r: np.ndarray) -> float:
    if len(r) < 3:
        return 0.0
    x = r[:, 0] - r[0, 0]
    y = r[:, 1] - r[0, 1]
    return 0.5 * float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))


# ---------------------------------------------------------------------------
# Slab sweep
# ---------------------------------------------------------------------------

def _edge_table(groups: Sequence[Group], classes: Sequence[int], origin: tuple[float, float]):
    x0s, y0s, x1s, y1s, gs, cs = [], [], [], [], [], []
    ox, oy = origin
    for g, (rings, c) in enumerate(zip(groups, classes)):
        for r in rings:
            if len(r) < 2:
                continue
            r = close_ring(r)
            x0s.append(r[:-1, 0] - ox)
            y0s.append(r[:-1, 1] - oy)
            x1s.append(r[1:, 0] - ox)
            y1s.append(r[1:, 1] - oy)
            n = len(r) - 1
            gs.append(np.full(n, g, dtype=np.int64))
            cs.append(np.full(n, c, dtype=np.int64))
    if not x0s:
        return None
    return (np.concatenate(x0s), np.concatenate(y0s), np.concatenate(x1s), np.concatenate(y1s),
            np.concatenate(gs), np.concatenate(cs))


def _crossing_xs(x0, y0, x1, y1, lo, hi, chunk: int = 256) -> np.ndarray:
    """x of every point where two edges cross or touch, within [lo, hi]."""
    n = len(x0)
    if n < 2:
        return np.empty(0)
    xmin, xmax = np.minimum(x0, x1), np.maximum(x0, x1)
    ymin, ymax = np.minimum(y0, y1), np.maximum(y0, y1)
    dx, dy = x1 - x0, y1 - y0
    out = []
    for s in range(0, n, chunk):
        e = slice(s, min(n, s + chunk))
        # candidate pairs (i in chunk, j > i) whose boxes overlap
        ov = (
            (xmin[e, None] <= xmax[None, :]) & (xmin[None, :] <= xmax[e, None])
            & (ymin[e, None] <= ymax[None, :]) & (ymin[None, :] <= ymax[e, None])
        )
        ii = np.arange(e.start, e.stop)[:, None]
        ov &= np.arange(n)[None, :] > ii
        a, b = np.nonzero(ov)
        if not len(a):
            continue
        a = a + e.start
        den = dx[a] * dy[b] - dy[a] * dx[b]
        ok = den != 0
        a, b, den = a[ok], b[ok], den[ok]
        t = ((x0[b] - x0[a]) * dy[b] - (y0[b] - y0[a]) * dx[b]) / den
        u = ((x0[b] - x0[a]) * dy[a] - (y0[b] - y0[a]) * dx[a]) / den
        hit = (t >= -1e-12) & (t <= 1 + 1e-12) & (u >= -1e-12) & (u <= 1 + 1e-12)
        if np.any(hit):
            xs = x0[a[hit]] + t[hit] * dx[a[hit]]
            out.append(xs[(xs > lo) & (xs < hi)])
    return np.concatenate(out) if out else np.empty(0)


class Sweep:
    """The slab decomposition of a Boolean combination of ring groups.

    ``classes[g]`` gives the class of group ``g``; a point is covered when
    every class present has a group holding it (even-odd per group).
    """

    def __init__(self, groups: Sequence[Group], classes: Sequence[int] | None = None, edges=None):
        if classes is None:
            classes = [0] * (len(groups) if edges is None else len(edges))
        self.n_classes = (max(classes) + 1) if len(classes) else 0
        self.empty = True
        if edges is not None:
            # raw edge sets per group; vertical edges may be missing (trapezoids)
            edges = [np.asarray(e, dtype=float).reshape(-1, 4) for e in edges]
            if self.n_classes == 0 or not any(len(e) for e in edges):
                return
            allp = np.vstack([e for e in edges if len(e)])
            self.origin = (float(min(allp[:, 0].min(), allp[:, 2].min())), float(min(allp[:, 1].min(), allp[:, 3].min())))
            o = np.array([self.origin[0], self.origin[1], self.origin[0], self.origin[1]])
            cat = np.vstack([e - o for e in edges if len(e)])
            x0, y0, x1, y1 = cat[:, 0], cat[:, 1], cat[:, 2], cat[:, 3]
            g = np.concatenate([np.full(len(e), k, dtype=np.int64) for k, e in enumerate(edges) if len(e)])
            c = np.asarray(classes, dtype=np.int64)[g]
        else:
            groups = [[np.asarray(r, dtype=float).reshape(-1, 2) for r in g] for g in groups]
            allv = [r for g in groups for r in g if len(r)]
            if not allv or self.n_classes == 0:
                return
            stacked = np.vstack(allv)
            self.origin = (float(stacked[:, 0].min()), float(stacked[:, 1].min()))
            table = _edge_table(groups, classes, self.origin)
            if table is None:
                return
            x0, y0, x1, y1, g, c = table
        walls = np.unique(x0[x0 == x1])
        # x-range where every class has some extent
        lo, hi = -np.inf, np.inf
        for k in range(self.n_classes):
            m = c == k
            if not np.any(m):
                return
            lo = max(lo, float(min(x0[m].min(), x1[m].min())))
            hi = min(hi, float(max(x0[m].max(), x1[m].max())))
        if not hi > lo:
            return
        keep = (x0 != x1) & (np.maximum(x0, x1) > lo) & (np.minimum(x0, x1) < hi)
        x0, y0, x1, y1, g, c = x0[keep], y0[keep], x1[keep], y1[keep], g[keep], c[keep]
        if not len(x0):
            return
        xs = np.concatenate([x0, x1, [lo, hi], _crossing_xs(x0, y0, x1, y1, lo, hi)])
        xs = np.unique(xs[(xs >= lo) & (xs <= hi)])
        # merge x values closer than a nanometre: a slab too thin to have a
        # midpoint strictly inside it would break the crossing parity
        if len(xs) > 1:
            xs = xs[np.r_[True, np.diff(xs) > 1e-9]]
        if len(xs) < 2:
            return
        self.empty = False
        self.xa, self.xb = xs[:-1], xs[1:]
        self.wall = np.searchsorted(walls, xs - 1e-9) < np.searchsorted(walls, xs + 1e-9, side="right")
        xm = 0.5 * (self.xa + self.xb)
        exlo, exhi = np.minimum(x0, x1), np.maximum(x0, x1)
        slope = (y1 - y0) / (x1 - x0)
        # (slab, edge) pairs where the edge spans the slab
        span_s, span_e = [], []
        for s0 in range(0, len(xm), 512):
            sl = slice(s0, min(len(xm), s0 + 512))
            m = (exlo[None, :] < xm[sl, None]) & (exhi[None, :] > xm[sl, None])
            s, e = np.nonzero(m)
            span_s.append(s + s0)
            span_e.append(e)
        self._cover(np.concatenate(span_s), np.concatenate(span_e), x0, y0, slope, g, c)

    def _cover(self, s, e, x0, y0, slope, g, c) -> None:
        """Find the covered ground, given which edge ``e`` spans which slab ``s``."""
        xm = 0.5 * (self.xa + self.xb)
        ym = y0[e] + (xm[s] - x0[e]) * slope[e]
        # parity of the crossing's group before it: rank within (slab, group) by y
        o1 = np.lexsort((ym, g[e], s))
        s1, g1 = s[o1], g[e][o1]
        first = np.ones(len(o1), dtype=bool)
        first[1:] = (s1[1:] != s1[:-1]) | (g1[1:] != g1[:-1])
        idx = np.arange(len(o1))
        start = np.maximum.accumulate(np.where(first, idx, 0))
        rank = np.empty(len(o1), dtype=np.int64)
        rank[o1] = idx - start
        delta = np.where(rank % 2 == 0, 1, -1)
        # sweep each slab upward; count odd groups per class
        o2 = np.lexsort((ym, s))
        self.s, self.e, self.ym = s[o2], e[o2], ym[o2]
        d2, c2 = delta[o2], c[e][o2]
        inside = np.ones(len(o2), dtype=bool)
        for k in range(self.n_classes):
            cnt = np.cumsum(np.where(c2 == k, d2, 0))
            inside &= cnt > 0
        same_next = np.zeros(len(o2), dtype=bool)
        same_next[:-1] = self.s[1:] == self.s[:-1]
        self.inside = inside & same_next  # the gap above crossing k is covered
        self.x0, self.y0, self.slope = x0, y0, slope

    def area(self) -> float:
        if self.empty:
            return 0.0
        k = np.nonzero(self.inside)[0]
        if not len(k):
            return 0.0
        gap = self.ym[k + 1] - self.ym[k]
        w = (self.xb - self.xa)[self.s[k]]
        return float(np.sum(gap * w))

    def trapezoid_edges(self) -> np.ndarray:
        """Boundary edges of the covered region, with covered ground on their left.

        Each run of covered cells of a slab gives a bottom edge (left to right) and a top
        edge (right to left), in the sweep's original coordinates; pieces of one edge in
        neighbouring slabs are joined. Their winding number is the covered region's
        indicator, which :func:`overlap_areas_oriented` needs. Vertical sides add nothing
        to it, but distances need those that the shapes themselves have.
        """
        return np.empty((0, 4)) if self.empty else self._sides()[0] + np.tile(self.origin, 2)

    def _sides(self) -> tuple[np.ndarray, np.ndarray]:
        """The boundary edges in local coordinates, and a slab that each is in."""
        n = len(self.s)
        has_next = np.zeros(n, dtype=bool)
        has_next[:-1] = self.s[1:] == self.s[:-1]
        cov = self.inside & has_next
        prev_cov = np.zeros(n, dtype=bool)
        prev_cov[1:] = cov[:-1] & (self.s[1:] == self.s[:-1])
        # a run starts at k when cell k is covered and the one below is not;
        # it ends at crossing j+1 where cell j is covered and cell j+1 is not
        starts = np.nonzero(cov & ~prev_cov)[0]
        next_cov = np.zeros(n, dtype=bool)
        next_cov[:-1] = cov[1:] & has_next[:-1]
        ends = np.nonzero(cov & ~next_cov)[0] + 1
        if not len(starts):
            return np.empty((0, 4)), np.empty(0, dtype=np.int64)
        slab = self.s[starts]

        def joined(edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            order = np.lexsort((slab, edge))
            e, s = edge[order], slab[order]
            new = np.r_[True, (e[1:] != e[:-1]) | (s[1:] != s[:-1] + 1)]
            first, last = np.nonzero(new)[0], np.append(np.nonzero(new)[0][1:], len(e)) - 1
            xa, xb = self.xa[s[first]], self.xb[s[last]]
            return np.column_stack([xa, self._y_at(e[first], xa), xb, self._y_at(e[first], xb)]), s[first]

        low, high = self.e[starts], self.e[ends]
        (bottom, at_bottom), (top, at_top) = joined(low), joined(high)
        sides, slabs = [bottom, top[:, [2, 3, 0, 1]]], [at_bottom, at_top]
        for x, wall, down in ((self.xb[slab], self.wall[slab + 1], False), (self.xa[slab], self.wall[slab], True)):
            side = np.column_stack([x, self._y_at(low, x), x, self._y_at(high, x)])[wall]
            sides.append(side[:, [2, 3, 0, 1]] if down else side)
            slabs.append(slab[wall])
        return np.vstack(sides), np.concatenate(slabs)

    def polygons(self) -> list[list[np.ndarray]]:
        """The covered region as valid polygons: shells counter-clockwise, each followed by its holes.

        The outline is what remains of the covered trapezoids' sides once the shared
        ones cancel.  Pieces that meet only at a point become separate polygons.
        """
        return [] if self.empty else _nested([r + self.origin for r, _ in self._rings()])

    def _rings(self) -> list[tuple[np.ndarray, int]]:
        """The outline's rings in local coordinates, and the slab boundary where each begins."""
        if not self.inside.any():
            return []
        k = np.nonzero(self.inside)[0]
        slab, low, high = self.s[k], self.e[k], self.e[k + 1]
        xs = np.append(self.xa, self.xb[-1])
        corners = [(slab, low), (slab + 1, low), (slab + 1, high), (slab, high)]
        at = np.concatenate([b for b, _ in corners])
        y = np.concatenate([self._y_at(e, xs[b]) for b, e in corners])
        # corners of one slab boundary closer than a tenth of a micrometre are one vertex
        order = np.lexsort((y, at))
        new = np.r_[True, (np.diff(at[order]) != 0) | (np.diff(y[order]) > 1e-7)]
        vertex = np.empty(len(order), dtype=np.int64)
        vertex[order] = np.cumsum(new) - 1
        boundary = at[order][new]
        xy = np.column_stack([xs[boundary], y[order][new]])
        v00, v10, v11, v01 = vertex.reshape(4, -1)
        # vertices of a boundary are numbered upwards, so its sides are steps between neighbours
        up = np.zeros(len(xy) + 1, dtype=np.int64)
        for v, d in ((v10, 1), (v11, -1), (v00, -1), (v01, 1)):
            np.add.at(up, v, d)
        up = np.cumsum(up)
        rising, falling = np.nonzero(up > 0)[0], np.nonzero(up < 0)[0]
        tail = np.concatenate([v00, v11, rising, falling + 1])
        head = np.concatenate([v10, v01, rising + 1, falling])
        source = np.concatenate([low, high, np.full(len(rising) + len(falling), -1)])
        n = len(xy)
        side, first, times = np.unique(tail * n + head, return_index=True, return_counts=True)
        back = side % n * n + side // n
        place = np.searchsorted(side, back).clip(max=len(side) - 1)
        kept = first[times > np.where(side[place] == back, times[place], 0)]
        tail, head, source = tail[kept], head[kept], source[kept]
        # where just two sides meet that were cut from one edge, they go on as one
        onward, arriving, leaving = np.arange(n), np.full(n, -2), np.full(n, -3)
        arriving[head], leaving[tail] = source, source
        inner = (arriving == leaving) & (np.bincount(head, minlength=n) == 1) & (np.bincount(tail, minlength=n) == 1)
        cut = inner[tail]
        onward[tail[cut]] = head[cut]
        for _ in range(n.bit_length()):
            if not inner[onward[head]].any():
                break
            onward = onward[onward]
        sides = dict(zip(zip(tail[~cut].tolist(), onward[head[~cut]].tolist()), source[~cut].tolist()))
        return [(xy[r], int(boundary[r[0]])) for r in _simple_rings(sides, xy)]

    def _y_at(self, edges, xs):
        return self.y0[edges] + (xs - self.x0[edges]) * self.slope[edges]

    def topology(self) -> tuple[int, int]:
        """(connected parts, holes) of the covered region.

        Cells are the gaps between consecutive crossings of a slab, plus an
        unbounded cell below and above.  Cells of equal coverage join when
        they are stacked in one slab or when their cross-sections at a
        shared slab boundary overlap with positive length (touching at a
        point does not join).  Holes are the bounded uncovered components.
        """
        if self.empty:
            return 0, 0
        n_slabs = len(self.xa)
        starts = np.searchsorted(self.s, np.arange(n_slabs), side="left")
        ends = np.searchsorted(self.s, np.arange(n_slabs), side="right")
        parent = [0]  # node 0 is the unbounded outside

        def new_node():
            parent.append(len(parent))
            return len(parent) - 1

        def find(a):
            while parent[a] != a:
                parent[a] = parent[parent[a]]
                a = parent[a]
            return a

        def union(a, b):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[ra] = rb

        columns = []  # per slab: (nodes, cov, lo_a, hi_a, lo_b, hi_b)
        covered_nodes = set()
        inf = np.inf
        for sl in range(n_slabs):
            k0, k1 = starts[sl], ends[sl]
            if k1 - k0 < 2:
                columns.append(([0], [False], [-inf], [inf], [-inf], [inf]))
                continue
            e = self.e[k0:k1]
            ya = self._y_at(e, self.xa[sl])
            yb = self._y_at(e, self.xb[sl])
            nodes, cov = [0], [False]
            lo_a, hi_a, lo_b, hi_b = [-inf], [ya[0]], [-inf], [yb[0]]
            for j in range(k1 - k0 - 1):
                c = bool(self.inside[k0 + j])
                if self.ym[k0 + j + 1] - self.ym[k0 + j] <= 1e-9:
                    c = cov[-1]  # a zero-height cell takes its neighbour's side
                if c == cov[-1]:
                    node = nodes[-1]
                else:
                    node = new_node()
                    if c:
                        covered_nodes.add(node)
                nodes.append(node)
                cov.append(c)
                lo_a.append(ya[j]); hi_a.append(ya[j + 1]); lo_b.append(yb[j]); hi_b.append(yb[j + 1])
            if not cov[-1]:
                union(nodes[-1], 0)
            nodes.append(0)
            cov.append(False)
            lo_a.append(ya[-1]); hi_a.append(inf); lo_b.append(yb[-1]); hi_b.append(inf)
            columns.append((nodes, cov, lo_a, hi_a, lo_b, hi_b))
        tol = 1e-9
        for sl, col in enumerate(columns):
            nodes, cov, lo_a, hi_a, lo_b, hi_b = col
            if sl == 0:
                for i, nd in enumerate(nodes):
                    if not cov[i] and hi_a[i] - lo_a[i] > tol:
                        union(nd, 0)
            if sl == n_slabs - 1:
                for i, nd in enumerate(nodes):
                    if not cov[i] and hi_b[i] - lo_b[i] > tol:
                        union(nd, 0)
                continue
            n2, c2, lo2, hi2 = columns[sl + 1][0], columns[sl + 1][1], columns[sl + 1][2], columns[sl + 1][3]
            i = j = 0
            while i < len(nodes) and j < len(n2):
                ov = min(hi_b[i], hi2[j]) - max(lo_b[i], lo2[j])
                if ov > tol and cov[i] == c2[j]:
                    union(nodes[i], n2[j])
                if hi_b[i] < hi2[j]:
                    i += 1
                else:
                    j += 1
        out_root = find(0)
        parts = {find(nd) for nd in covered_nodes}
        holes = set()
        for col in columns:
            for nd, c in zip(col[0], col[1]):
                if not c and find(nd) != out_root:
                    holes.add(find(nd))
        return len(parts), len(holes)


def _nested(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Polygons of rings that don't cross: each shell, counter-clockwise, with the holes in it."""
    sizes = [signed_area(r) for r in rings]
    parts = [[rings[i]] for i in sorted(range(len(rings)), key=sizes.__getitem__) if sizes[i] > 0]
    for hole in (r for r, size in zip(rings, sizes) if size < 0):
        owner = next((p for p in parts if _point_in_ring(0.5 * (hole[0] + hole[1]), p[0])), None)
        if owner is not None:
            owner.append(hole)
    return parts


def _simple_rings(sides: dict[tuple[int, int], int], xy: np.ndarray) -> list[list[int]]:
    """Join directed sides, covered ground on their left, into closed rings that visit no vertex twice.

    Where several rings meet, a ring goes on along the ground it came by.  Vertices
    between two sides cut from the same edge are left out.
    """
    leaving: dict[int, list[int]] = {}
    for a, b in sides:
        leaving.setdefault(a, []).append(b)

    def angle(a: int, b: int) -> float:
        return math.atan2(xy[b, 1] - xy[a, 1], xy[b, 0] - xy[a, 0])

    rings = []
    for first in list(leaving):
        while leaving[first]:
            path, place, v = [first], {first: 0}, leaving[first].pop()
            while True:
                if v in place:
                    ring = path[place[v]:]
                    for u in ring[1:]:
                        del place[u]
                    path = path[:place[v] + 1]
                    kinds = [sides[a, b] for a, b in zip(ring, ring[1:] + ring[:1])]
                    ring = [u for u, before, after in zip(ring, kinds[-1:] + kinds, kinds) if before != after]
                    if len(ring) > 2:
                        rings.append(ring + ring[:1])
                    if v == first:
                        break
                else:
                    place[v] = len(path)
                    path.append(v)
                nexts = leaving[v]
                if not nexts:
                    raise ValueError("the outline of a region is not closed")
                if len(nexts) == 1:
                    v = nexts.pop()
                    continue
                back = angle(v, path[-2])
                v = nexts.pop(min(range(len(nexts)), key=lambda i: (back - angle(v, nexts[i])) % (2 * math.pi)))
    return rings


def even_odd_area(rings: Sequence[Ring]) -> float:
    """Area of the region enclosed by an odd number of the rings."""
    return Sweep([rings]).area()


# ---------------------------------------------------------------------------
# Segment contact
# ---------------------------------------------------------------------------

def _segments(rings: Sequence[Ring]):
    segs = []
    for r in rings:
        r = close_ring(r)
        if len(r) >= 2:
            segs.append(np.hstack([r[:-1], r[1:]]))
    return np.vstack(segs) if segs else np.empty((0, 4))


def segments_touch(a: np.ndarray, b: np.ndarray, tol: float = 1e-9) -> bool:
    """Whether any segment of ``a`` meets any segment of ``b`` (closed segments)."""
    if not len(a) or not len(b):
        return False
    ox, oy = min(a[:, 0].min(), b[:, 0].min()), min(a[:, 1].min(), b[:, 1].min())
    a = a - [ox, oy, ox, oy]
    b = b - [ox, oy, ox, oy]
    axmin, axmax = np.minimum(a[:, 0], a[:, 2]), np.maximum(a[:, 0], a[:, 2])
    aymin, aymax = np.minimum(a[:, 1], a[:, 3]), np.maximum(a[:, 1], a[:, 3])
    bxmin, bxmax = np.minimum(b[:, 0], b[:, 2]), np.maximum(b[:, 0], b[:, 2])
    bymin, bymax = np.minimum(b[:, 1], b[:, 3]), np.maximum(b[:, 1], b[:, 3])
    ov = (
        (axmin[:, None] <= bxmax[None, :] + tol) & (bxmin[None, :] <= axmax[:, None] + tol)
        & (aymin[:, None] <= bymax[None, :] + tol) & (bymin[None, :] <= aymax[:, None] + tol)
    )
    i, j = np.nonzero(ov)
    if not len(i):
        return False
    p, p2, q, q2 = a[i, :2], a[i, 2:], b[j, :2], b[j, 2:]

    def orient(u, v, w):
        return (v[:, 0] - u[:, 0]) * (w[:, 1] - u[:, 1]) - (v[:, 1] - u[:, 1]) * (w[:, 0] - u[:, 0])

    d1, d2 = orient(q, q2, p), orient(q, q2, p2)
    d3, d4 = orient(p, p2, q), orient(p, p2, q2)
    scale = tol * (1.0 + np.abs(a[i]).max(axis=1) + np.abs(b[j]).max(axis=1)) ** 2
    proper = (((d1 > scale) & (d2 < -scale)) | ((d1 < -scale) & (d2 > scale))) & (
        ((d3 > scale) & (d4 < -scale)) | ((d3 < -scale) & (d4 > scale))
    )
    if np.any(proper):
        return True

    def on_seg(u, v, w, d):
        return (np.abs(d) <= scale) & (np.minimum(u[:, 0], v[:, 0]) - tol <= w[:, 0]) & (
            w[:, 0] <= np.maximum(u[:, 0], v[:, 0]) + tol) & (np.minimum(u[:, 1], v[:, 1]) - tol <= w[:, 1]) & (
            w[:, 1] <= np.maximum(u[:, 1], v[:, 1]) + tol)

    return bool(np.any(on_seg(q, q2, p, d1) | on_seg(q, q2, p2, d2) | on_seg(p, p2, q, d3) | on_seg(p, p2, q2, d4)))


# ---------------------------------------------------------------------------
# Buffers
# ---------------------------------------------------------------------------

def point_buffer_ring(x: float, y: float, radius: float, quad_segs: int = 16) -> np.ndarray:
    """Regular polygon with ``4 * quad_segs`` vertices on the circle, one due east."""
    n = 4 * quad_segs
    ang = -np.arange(n + 1) * (2 * math.pi / n)
    ring = np.column_stack([x + radius * np.cos(ang), y + radius * np.sin(ang)])
    ring[-1] = ring[0]
    return ring


def _arc(cx, cy, radius, start, end, quantum):
    """Arc points from angle ``start`` to ``end`` split into equal steps no longer
    than about ``quantum`` (rounded to the nearest whole number of steps)."""
    total = abs(end - start)
    n = int(total / quantum + 0.5)
    if n < 1:
        angs = np.array([start, end])
    else:
        angs = start + (end - start) * np.arange(n + 1) / n
    return np.column_stack([cx + radius * np.cos(angs), cy + radius * np.sin(angs)])


def line_buffer_pieces(parts: Sequence[np.ndarray], radius: float, quad_segs: int = 8) -> list[np.ndarray]:
    """Convex pieces whose union is the round-capped, round-joined buffer of a line.

    One rectangle per edge, a round cap at each open end, and a round join
    (a fan of the arc) on the outer side of every bend.  Arcs are split into
    equal steps of about π / (2 · quad_segs).  A closed part gets a join at
    its closing vertex and no caps; a part with one distinct vertex becomes
    a regular polygon around it.
    """
    q = math.pi / (2 * quad_segs)
    r = radius
    pieces: list[np.ndarray] = []
    for part in parts:
        p = dedupe_consecutive(np.asarray(part, dtype=float).reshape(-1, 2))
        if len(p) == 0:
            continue
        if len(p) == 1:
            pieces.append(point_buffer_ring(p[0, 0], p[0, 1], r, quad_segs))
            continue
        closed = len(p) >= 4 and p[0, 0] == p[-1, 0] and p[0, 1] == p[-1, 1]
        d = np.diff(p, axis=0)
        th = np.arctan2(d[:, 1], d[:, 0])
        nx, ny = -np.sin(th), np.cos(th)  # left normal
        for i in range(len(d)):
            a, b = p[i], p[i + 1]
            pieces.append(np.array([
                [a[0] - r * nx[i], a[1] - r * ny[i]], [b[0] - r * nx[i], b[1] - r * ny[i]],
                [b[0] + r * nx[i], b[1] + r * ny[i]], [a[0] + r * nx[i], a[1] + r * ny[i]],
                [a[0] - r * nx[i], a[1] - r * ny[i]],
            ]))
        joins = list(range(1, len(d)))
        if closed:
            joins.append(0)
        for i in joins:
            ta = th[i - 1] if i > 0 else th[-1]
            tb = th[i]
            v = p[i]
            turn = math.atan2(math.sin(tb - ta), math.cos(tb - ta))
            if turn == 0.0:
                continue
            if abs(turn) >= math.pi - 1e-15:
                turn = math.pi
            if turn > 0:  # left turn: outer side is the right
                arc = _arc(v[0], v[1], r, ta - math.pi / 2, ta - math.pi / 2 + turn, q)
            else:
                arc = _arc(v[0], v[1], r, ta + math.pi / 2, ta + math.pi / 2 + turn, q)
            pieces.append(np.vstack([v, arc, v]))
        if not closed:
            a = p[0]
            cap = _arc(a[0], a[1], r, th[0] + math.pi / 2, th[0] + 3 * math.pi / 2, q)
            pieces.append(np.vstack([cap, cap[:1]]))
            b = p[-1]
            cap = _arc(b[0], b[1], r, th[-1] - math.pi / 2, th[-1] + math.pi / 2, q)
            pieces.append(np.vstack([cap, cap[:1]]))
    return pieces


def straight_buffer_area(length: float, radius: float, quad_segs: int = 8) -> float:
    """Closed form for a two-vertex line: 2·r·L plus the 4·quad_segs-gon of the caps."""
    n = 4 * quad_segs
    return 2 * radius * length + 0.5 * n * radius * radius * math.sin(2 * math.pi / n)


# ---------------------------------------------------------------------------
# Validity (OGC simple features)
# ---------------------------------------------------------------------------

def _point_in_ring(pt, r: np.ndarray) -> bool:
    x, y = pt
    r = close_ring(r)
    x0, y0, x1, y1 = r[:-1, 0], r[:-1, 1], r[1:, 0], r[1:, 1]
    cond = (y0 > y) != (y1 > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        xi = x0 + (y - y0) * (x1 - x0) / (y1 - y0)
    return bool(np.count_nonzero(cond & (xi > x)) % 2)


def rebuilt(polygons) -> list[list[np.ndarray]]:
    """Valid polygons of the ground that an odd number of the rings of all parts enclose."""
    rings = [np.asarray(r, dtype=float).reshape(-1, 2) for part in polygons for r in part]
    return Sweep([rings]).polygons()


def valid_topology(polygons) -> tuple[float, int]:
    """(area, parts) of a valid polygon: holes subtracted, one part per stored part."""
    area = 0.0
    for part in polygons:
        rings = [np.asarray(r, dtype=float).reshape(-1, 2) for r in part]
        if rings:
            area += abs(signed_area(close_ring(rings[0]))) - sum(abs(signed_area(close_ring(h))) for h in rings[1:])
    return area, len([p for p in polygons if len(p)])


# ---------------------------------------------------------------------------
# Vectorised paths for many pairs at once
# ---------------------------------------------------------------------------

def cuts(costs: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices whose costs add up to about ``most``."""
    total = np.cumsum(costs)
    ends = np.searchsorted(total, np.arange(most, total[-1] + most, most)) + 1 if len(total) else []
    start = 0
    for end in np.unique(np.minimum(ends, len(costs))).astype(int).tolist():
        yield slice(start, end)
        start = end


def spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every index of the ranges that begin at ``starts``, and the number of the range it is in."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(len(owner)), owner


def _contact_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Boolean matrix: segment a[i] meets segment b[j]."""
    return contacts(a[:, None], b[None, :])


def contacts(a: np.ndarray, b: np.ndarray, tol: float = 1e-9) -> np.ndarray:
    """Whether closed segments of ``a`` and ``b`` meet, one by one (or as the arrays broadcast).

    Segments are rows (x0, y0, x1, y1) in coordinates near the origin.
    """
    ax0, ay0, ax1, ay1 = (a[..., k] for k in range(4))
    bx0, by0, bx1, by1 = (b[..., k] for k in range(4))

    def orient(px, py, qx, qy, rx, ry):
        return (qx - px) * (ry - py) - (qy - py) * (rx - px)

    d1 = orient(bx0, by0, bx1, by1, ax0, ay0)
    d2 = orient(bx0, by0, bx1, by1, ax1, ay1)
    d3 = orient(ax0, ay0, ax1, ay1, bx0, by0)
    d4 = orient(ax0, ay0, ax1, ay1, bx1, by1)
    la = np.hypot(ax1 - ax0, ay1 - ay0)
    lb = np.hypot(bx1 - bx0, by1 - by0)
    eps = tol * (1.0 + la * lb)
    proper = (((d1 > eps) & (d2 < -eps)) | ((d1 < -eps) & (d2 > eps))) & (
        ((d3 > eps) & (d4 < -eps)) | ((d3 < -eps) & (d4 > eps)))

    def within(px, py, qx, qy, rx, ry):
        return (np.minimum(px, qx) - tol <= rx) & (rx <= np.maximum(px, qx) + tol) & (
            np.minimum(py, qy) - tol <= ry) & (ry <= np.maximum(py, qy) + tol)

    touch = ((np.abs(d1) <= eps) & within(bx0, by0, bx1, by1, ax0, ay0)) | (
        (np.abs(d2) <= eps) & within(bx0, by0, bx1, by1, ax1, ay1)) | (
        (np.abs(d3) <= eps) & within(ax0, ay0, ax1, ay1, bx0, by0)) | (
        (np.abs(d4) <= eps) & within(ax0, ay0, ax1, ay1, bx1, by1))
    return proper | touch


def ring_self_contact_fast(r: np.ndarray) -> bool:
    """Vectorised: a closed ring crosses or touches itself other than at shared vertices
    of neighbouring edges, or folds back onto itself."""
    r = close_ring(dedupe_consecutive(close_ring(r)))
    n = len(r) - 1
    if n < 3:
        return False
    o = r.min(axis=0)
    rr = r - o
    segs = np.hstack([rr[:-1], rr[1:]])
    m = _contact_matrix(segs, segs)
    i, j = np.triu_indices(n, k=2)
    keep = ~((i == 0) & (j == n - 1))
    if np.any(m[i[keep], j[keep]]):
        return True
    d = np.diff(rr, axis=0)
    nxt = np.roll(d, -1, axis=0)
    cross = d[:, 0] * nxt[:, 1] - d[:, 1] * nxt[:, 0]
    dot = d[:, 0] * nxt[:, 0] + d[:, 1] * nxt[:, 1]
    scale = 1e-12 * (np.hypot(d[:, 0], d[:, 1]) * np.hypot(nxt[:, 0], nxt[:, 1]))
    return bool(np.any((np.abs(cross) <= scale) & (dot < 0)))


def fast_validity(polygons) -> dict[str, bool]:
    """Why a polygon or multipolygon breaks OGC validity (empty dict when valid).

    Keys: ``self_crossing`` (a ring crosses or touches itself), ``collapsed`` (a
    ring under 4 vertices or enclosing zero area), ``ring_crossing`` (rings of a
    part cross, or a hole lies outside its shell or inside another hole) and
    ``overlapping_parts`` (parts share area).  Orientation, repeated consecutive
    vertices and a one-part MultiPolygon are not faults.  Expensive exact checks
    run only when a cheap test finds contact between rings or parts.
    """
    reasons: dict[str, bool] = {}
    parts = []
    for part in polygons:
        rings = [close_ring(dedupe_consecutive(np.asarray(r, dtype=float).reshape(-1, 2))) for r in part]
        rings = [r for r in rings if len(r)]
        if rings:
            parts.append(rings)
    if not parts:
        return reasons
    o = np.vstack([r for p in parts for r in p]).min(axis=0)
    parts = [[r - o for r in p] for p in parts]
    for rings in parts:
        for r in rings:
            if len(r) < 4:
                reasons["collapsed"] = True
            elif ring_self_contact_fast(r):
                reasons["self_crossing"] = True
                if even_odd_area([r]) <= 1e-12 * (1 + np.ptp(r[:, 0]) * np.ptp(r[:, 1])):
                    reasons["collapsed"] = True
            elif abs(signed_area(r)) <= 1e-12 * (1 + np.ptp(r[:, 0]) * np.ptp(r[:, 1])):
                reasons["collapsed"] = True
        shell, holes = rings[0], rings[1:]
        if holes:
            sseg = _segments([shell])
            for h_i, h in enumerate(holes):
                if not (_point_in_ring(h[0], shell) or _point_in_ring(0.5 * (h[0] + h[1]), shell)):
                    reasons["ring_crossing"] = True
                elif np.any(_contact_matrix(_segments([h]), sseg)):
                    # Ground of the hole outside the shell adds to the even-odd area; a hole that fills
                    # its shell leaves none.
                    size, left = abs(signed_area(shell)), even_odd_area([shell, h])
                    if left > size - abs(signed_area(h)) + 1e-9 * (1 + size) or left <= 1e-9 * (1 + size):
                        reasons["ring_crossing"] = True
                for other in holes[h_i + 1:]:
                    if np.any(_contact_matrix(_segments([h]), _segments([other]))):
                        both = abs(signed_area(h)) + abs(signed_area(other))
                        if even_odd_area([h, other]) < both - 1e-9 * (1 + both):
                            reasons["ring_crossing"] = True
                    elif _point_in_ring(other[0], h) or _point_in_ring(h[0], other):
                        reasons["ring_crossing"] = True
    if len(parts) > 1:
        segs = [_segments(p) for p in parts]
        suspect = False
        for a in range(len(parts)):
            for b in range(a + 1, len(parts)):
                if np.any(_contact_matrix(segs[a], segs[b])) or _point_in_ring(parts[a][0][0], parts[b][0]) or \
                        _point_in_ring(parts[b][0][0], parts[a][0]):
                    suspect = True
        if suspect:
            areas = [Sweep([p]).area() for p in parts]
            union = Sweep(parts).area()
            if sum(areas) - union > 1e-9 * (1.0 + sum(areas)):
                reasons["overlapping_parts"] = True
    return reasons


def oriented_edges(polygons) -> np.ndarray:
    """Edges (x0, y0, x1, y1) of a valid polygon with shells counter-clockwise and holes clockwise."""
    out = []
    for part in polygons:
        for k, r in enumerate(part):
            r = close_ring(np.asarray(r, dtype=float).reshape(-1, 2))
            if len(r) < 4:
                continue
            sa = signed_area(r)
            if (k == 0 and sa < 0) or (k > 0 and sa > 0):
                r = r[::-1]
            out.append(np.hstack([r[:-1], r[1:]]))
    return np.vstack(out) if out else np.empty((0, 4))


def overlap_areas_oriented(pair_idx_a, ea, pair_idx_b, eb, n_pairs: int) -> np.ndarray:
    """Intersection areas of many pairs of oriented regions at once.

    ``ea`` / ``eb`` hold edges (x0, y0, x1, y1) in local coordinates, and
    ``pair_idx_*`` the pair each edge belongs to; each side of a pair is a
    region whose counter-clockwise winding number is its indicator (a valid
    polygon with shells counter-clockwise and holes clockwise, or a convex
    polygon).  For every edge pair e, f whose x-ranges overlap by w > 0, with
    u and v the height differences of e over f at the two ends of the overlap::

        m(u, v) = (|u| + |v|) / 2             if u·v >= 0
                  (u² + v²) / (2 (|u| + |v|))  otherwise
        area    = -1/2 Σ sgn(Δx_e) sgn(Δx_f) w m(u, v)
    """
    out = np.zeros(n_pairs)
    # vertical edges add nothing
    a, b = ea[:, 0] != ea[:, 2], eb[:, 0] != eb[:, 2]
    sides = [(pair_idx_a[a], ea[a]), (pair_idx_b[b], eb[b])]
    if not a.any() or not b.any():
        return out
    # pairs lie side by side on one axis, so that a search finds the edges that begin in an edge's x-range
    least = min(min(e[:, 0].min(), e[:, 2].min()) for _, e in sides)
    width = max(max(e[:, 0].max(), e[:, 2].max()) for _, e in sides) - least + 1.0
    ranges = [(np.minimum(e[:, 0], e[:, 2]) - least + g * width, np.maximum(e[:, 0], e[:, 2]) - least + g * width)
              for g, e in sides]

    def y_at(s, x):
        return s[:, 1] + (x - s[:, 0]) * (s[:, 3] - s[:, 1]) / (s[:, 2] - s[:, 0])

    for one, two, side in ((0, 1, "left"), (1, 0, "right")):
        order = np.argsort(ranges[two][0], kind="stable")
        begins = ranges[two][0][order]
        first = np.searchsorted(begins, ranges[one][0], side=side)
        counts = np.maximum(np.searchsorted(begins, ranges[one][1], side="left") - first, 0)
        for part in cuts(counts, EDGE_PAIRS):
            at, owner = spread(first[part], counts[part])
            pair, e, f = sides[one][0][part][owner], sides[one][1][part][owner], sides[two][1][order[at]]
            lo = np.maximum(np.minimum(e[:, 0], e[:, 2]), np.minimum(f[:, 0], f[:, 2]))
            hi = np.minimum(np.maximum(e[:, 0], e[:, 2]), np.maximum(f[:, 0], f[:, 2]))
            u, v = y_at(e, lo) - y_at(f, lo), y_at(e, hi) - y_at(f, hi)
            au, av = np.abs(u), np.abs(v)
            with np.errstate(divide="ignore", invalid="ignore"):
                m = np.where(u * v >= 0, (au + av) / 2, (u * u + v * v) / (2 * (au + av)))
            sgn = np.sign(e[:, 2] - e[:, 0]) * np.sign(f[:, 2] - f[:, 0])
            out += np.bincount(pair, -0.5 * sgn * np.maximum(hi - lo, 0.0) * np.nan_to_num(m), n_pairs)
    return out


def segment_distances(pair_idx_a, sa_, pair_idx_b, sb_, n_pairs: int) -> np.ndarray:
    """Least distance between the segments of side a and side b of each pair."""
    out = np.full(n_pairs, np.inf)
    if not len(sa_) or not len(sb_):
        return out
    oa = np.argsort(pair_idx_a, kind="stable")
    ob = np.argsort(pair_idx_b, kind="stable")
    pa_, sa_ = pair_idx_a[oa], sa_[oa]
    pb_, sb_ = pair_idx_b[ob], sb_[ob]
    ca = np.bincount(pa_, minlength=n_pairs)
    cb = np.bincount(pb_, minlength=n_pairs)
    st_a = np.concatenate([[0], np.cumsum(ca)[:-1]])
    st_b = np.concatenate([[0], np.cumsum(cb)[:-1]])
    counts = ca * cb
    total = int(counts.sum())
    if total == 0:
        return out
    pair = np.repeat(np.arange(n_pairs), counts)
    within = np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
    cbp = np.maximum(cb[pair], 1)
    s, t = sa_[st_a[pair] + within // cbp], sb_[st_b[pair] + within % cbp]

    def pt_seg(px, py, q):
        dx, dy = q[:, 2] - q[:, 0], q[:, 3] - q[:, 1]
        ll = dx * dx + dy * dy
        with np.errstate(divide="ignore", invalid="ignore"):
            tt = np.where(ll > 0, ((px - q[:, 0]) * dx + (py - q[:, 1]) * dy) / ll, 0.0)
        tt = np.clip(tt, 0.0, 1.0)
        return np.hypot(px - (q[:, 0] + tt * dx), py - (q[:, 1] + tt * dy))

    d = np.minimum.reduce([pt_seg(s[:, 0], s[:, 1], t), pt_seg(s[:, 2], s[:, 3], t),
                           pt_seg(t[:, 0], t[:, 1], s), pt_seg(t[:, 2], t[:, 3], s)])
    # proper crossings have distance 0
    def orient(p, q, r):
        return (q[:, 0] - p[:, 0]) * (r[:, 1] - p[:, 1]) - (q[:, 1] - p[:, 1]) * (r[:, 0] - p[:, 0])

    d1 = orient(t[:, :2], t[:, 2:], s[:, :2])
    d2 = orient(t[:, :2], t[:, 2:], s[:, 2:])
    d3 = orient(s[:, :2], s[:, 2:], t[:, :2])
    d4 = orient(s[:, :2], s[:, 2:], t[:, 2:])
    cross = (d1 * d2 < 0) & (d3 * d4 < 0)
    d = np.where(cross, 0.0, d)
    np.minimum.at(out, pair, d)
    return out


def points_in_regions(pair_idx, edges, px, py, n_pairs: int) -> np.ndarray:
    """Even-odd test of one point per pair against that pair's edges."""
    if not len(edges):
        return np.zeros(n_pairs, dtype=bool)
    # vertical ray upwards, so edge sets without vertical sides (trapezoids) work too
    x, y = px[pair_idx], py[pair_idx]
    x0, x1 = edges[:, 0], edges[:, 2]
    cond = (x0 > x) != (x1 > x)
    with np.errstate(divide="ignore", invalid="ignore"):
        yi = edges[:, 1] + (x - x0) * (edges[:, 3] - edges[:, 1]) / (x1 - x0)
    hit = cond & (yi > y)
    return (np.bincount(pair_idx, weights=hit.astype(float), minlength=n_pairs) % 2) == 1
