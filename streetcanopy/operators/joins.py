"""Spatial joins expressed as grid-cell equi-joins.

Space is cut into square cells; each side is exploded to the cells its
bounding box touches, the two sides are hash-joined on the cell, and an
exact predicate filters the candidates (Patel and DeWitt, SIGMOD 1996).
Catalyst plans these as ordinary shuffled (or, when AQE measures a side to
be small, broadcast) equi-joins: no Cartesian product or nested loop.

Each point is put in exactly one cell, so a pair meets once and no ``distinct`` is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cell_of(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(float(cell))).cast("long")


def cell_range(lo: Column, hi: Column, cell: float) -> Column:
    return F.sequence(cell_of(lo, cell), cell_of(hi, cell))


def polygon_contains_offset(dx: Column, dy: Column, radius: float | Column, quad_segs: int = 16,
                            tol: float = 1e-9) -> Column:
    """Whether offset (dx, dy) lies in or on the regular polygon buffer of a point.

    The buffer has ``4 * quad_segs`` vertices on the circle of the given
    radius, one of them due east.  Along direction θ the boundary sits at
    ``r cos(α/2) / cos((θ mod α) − α/2)`` with α the central angle, so the
    test needs no polygon.  By symmetry only |dx|, |dy| matter.
    """
    alpha = math.pi / (2 * quad_segs)
    ax, ay = F.abs(dx), F.abs(dy)
    theta = F.atan2(ay, ax)
    m = theta - F.lit(alpha) * F.floor(theta / F.lit(alpha))
    dist = F.hypot(ax, ay)
    r = radius if isinstance(radius, Column) else F.lit(float(radius))
    return dist * F.cos(m - F.lit(alpha / 2)) <= r * F.lit(math.cos(alpha / 2)) + F.lit(tol) * (r + F.lit(1.0))


def points_in_point_buffers(points: DataFrame, targets: DataFrame, radius: float, quad_segs: int = 16,
                            cell: float | None = None, px: str = "px", py: str = "py", tx: str = "cx",
                            ty: str = "cy") -> DataFrame:
    """Pairs (point row, target row) where the target location lies in the point's buffer.

    ``points`` carry their location in ``px, py`` and ``targets`` in
    ``cx, cy`` (for example road centroids).  Each point lands in one cell;
    each target is copied to the (at most four) cells within ``radius``.
    Rows with null coordinates match nothing: their cell is null.
    """
    size = float(cell) if cell else 2.0 * float(radius)
    pts = points.withColumns(
        {"_gx": cell_of(F.col(px), size), "_gy": cell_of(F.col(py), size)}
    )
    tgt = (
        targets.withColumn("_gx", F.explode(cell_range(F.col(tx) - radius, F.col(tx) + radius, size)))
        .withColumn("_gy", F.explode(cell_range(F.col(ty) - radius, F.col(ty) + radius, size)))
    )
    joined = pts.join(tgt, ["_gx", "_gy"], "inner")
    hit = polygon_contains_offset(F.col(tx) - F.col(px), F.col(ty) - F.col(py), radius, quad_segs)
    return joined.where(hit).drop("_gx", "_gy")
