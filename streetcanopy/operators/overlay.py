"""Road buffers against tree polygons: candidate pairs, exact overlap areas.

Three passes, each a plain DataFrame step:

1. **Road side** (one Python pass per distinct road version): buffer area,
   the buffer as *winding-one* edges (the exact polygon of a straight road,
   or the trapezoids of a bent road's union of round-joined pieces) and the
   centre-line segments.
2. **Tree side** (one pass per tree, which is also the validity check and
   repair): OGC validity with reasons, and the repaired tree as winding-one
   edges — the valid polygon with shells counter-clockwise and holes
   clockwise, or, for an invalid one, the trapezoids of the region covered
   by an odd number of its rings.
3. **Pairs**: a grid box join in the JVM finds candidates; one vectorised
   NumPy pass per Arrow batch integrates every candidate's overlap with the
   edge-pair formula of :func:`kernel.overlap_areas_oriented`, and decides
   contact from the distance between the tree and the road's centre line.
   Only candidates whose boundary lies in the thin band between the buffer
   polygon's inner and outer radius are settled by the exact slab sweep.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetcanopy.functions import kernel, many
from streetcanopy.functions.arrow_geom import line_parts, polygon_parts
from streetcanopy.functions.measure import bounds
from streetcanopy.operators.joins import cell_of
from streetcanopy.session import ship_package

RADIUS = 30.0
ROAD_QUAD_SEGS = 8
PAIR_CELL = 250.0


# ---------------------------------------------------------------------------
# Candidate pairs (JVM)
# ---------------------------------------------------------------------------

def opaque_cells(df: DataFrame, box: Column, cell: float, prefix: str) -> DataFrame:
    """Copy each row to the grid cells its box covers, emitting cell and box from a generator.

    The box fields come out of the generator, so join predicates on them
    stay above it and never drag the (possibly expensive) expressions that
    built the box into pushed-down filters.  Null boxes give no rows.
    """
    b = F.col("_box")
    cells = F.flatten(
        F.transform(
            F.sequence(cell_of(b["min_x"], cell), cell_of(b["max_x"], cell)),
            lambda gx: F.transform(
                F.sequence(cell_of(b["min_y"], cell), cell_of(b["max_y"], cell)),
                lambda gy: F.struct(
                    gx.alias("_gx"), gy.alias("_gy"),
                    b["min_x"].alias(f"{prefix}min_x"), b["min_y"].alias(f"{prefix}min_y"),
                    b["max_x"].alias(f"{prefix}max_x"), b["max_y"].alias(f"{prefix}max_y"),
                ),
            ),
        )
    )
    keep = [c for c in df.columns if c != "_box"]
    return df.withColumn("_box", box).select(*keep, F.inline(cells))


def box_pairs(left: DataFrame, lbox: Column, right: DataFrame, rbox: Column, cell: float = PAIR_CELL) -> DataFrame:
    """Pairs whose boxes overlap or touch, each pair once (owner-cell rule)."""
    lc = opaque_cells(left, lbox, cell, "l_")
    rc = opaque_cells(right, rbox, cell, "r_")
    cond = (
        (F.col("l_min_x") <= F.col("r_max_x")) & (F.col("r_min_x") <= F.col("l_max_x"))
        & (F.col("l_min_y") <= F.col("r_max_y")) & (F.col("r_min_y") <= F.col("l_max_y"))
        & (cell_of(F.greatest(F.col("l_min_x"), F.col("r_min_x")), cell) == F.col("_gx"))
        & (cell_of(F.greatest(F.col("l_min_y"), F.col("r_min_y")), cell) == F.col("_gy"))
    )
    box_cols = [f"{p}{k}" for p in ("l_", "r_") for k in ("min_x", "min_y", "max_x", "max_y")]
    return lc.join(rc, ["_gx", "_gy"], "inner").where(cond).drop("_gx", "_gy", *box_cols)


def road_boxes(geom: Column, radius: float = RADIUS) -> Column:
    """Bounding box of a road widened by the buffer radius."""
    b = bounds(geom)
    return F.struct(
        (b["min_x"] - radius).alias("min_x"), (b["min_y"] - radius).alias("min_y"),
        (b["max_x"] + radius).alias("max_x"), (b["max_y"] + radius).alias("max_y"),
    )


# ---------------------------------------------------------------------------
# Per-geometry measures (run inside tasks)
# ---------------------------------------------------------------------------

def _straight(parts):
    """The one segment (or point) of a single-part road with at most two distinct vertices, else None."""
    simple = [kernel.dedupe_consecutive(np.asarray(p, dtype=float)) for p in parts if len(p)]
    if len(simple) == 1 and len(simple[0]) <= 2:
        return simple[0]
    return None


def straight_buffer_ring(seg: np.ndarray, radius: float = RADIUS, quad_segs: int = ROAD_QUAD_SEGS) -> np.ndarray:
    """Buffer outline, counter-clockwise, of a straight two-vertex road or a single point."""
    pieces = kernel.line_buffer_pieces([seg], radius, quad_segs)
    if len(seg) == 1:
        return pieces[0][::-1]
    end_cap, start_cap = pieces[-1][:-1], pieces[-2][:-1]
    return np.vstack([end_cap, start_cap, end_cap[:1]])


def buffer_of(parts, radius: float = RADIUS, quad_segs: int = ROAD_QUAD_SEGS):
    """(pieces, area, sweep) of a road's buffer; closed form for a straight road."""
    pieces = kernel.line_buffer_pieces(parts, radius, quad_segs)
    if not pieces:
        return pieces, None, None
    seg = _straight(parts)
    if seg is not None:
        length = 0.0 if len(seg) == 1 else float(np.hypot(*(seg[1] - seg[0])))
        return pieces, kernel.straight_buffer_area(length, radius, quad_segs), None
    sw = kernel.Sweep([[p] for p in pieces])
    return pieces, sw.area(), sw


def road_side(parts, radius: float = RADIUS, quad_segs: int = ROAD_QUAD_SEGS):
    """(buf_area, winding-one buffer edges, centre-line segments) of one road."""
    pieces, area, sw = buffer_of(parts, radius, quad_segs)
    if area is None:
        return None, np.empty((0, 4)), np.empty((0, 4))
    if sw is None:
        ring = straight_buffer_ring(_straight(parts), radius, quad_segs)
        edges = np.hstack([ring[:-1], ring[1:]])
    else:
        edges = sw.trapezoid_edges()
    return area, edges, _centre_line(parts)


def _centre_line(parts) -> np.ndarray:
    segs = []
    for p in parts:
        q = kernel.dedupe_consecutive(np.asarray(p, dtype=float))
        if len(q) == 1:
            segs.append(np.hstack([q, q]))
        elif len(q) > 1:
            segs.append(np.hstack([q[:-1], q[1:]]))
    return np.vstack(segs) if segs else np.empty((0, 4))


def tree_side(parts):
    """(validity reasons, winding-one edges of the repaired tree, repaired area)."""
    reasons = kernel.fast_validity(parts)
    if not reasons:
        edges = kernel.oriented_edges(parts)
        area, _ = kernel.valid_topology(parts)
        return reasons, edges, area
    rings = [r for part in parts for r in part if len(r)]
    if not rings:
        return reasons, np.empty((0, 4)), 0.0
    sw = kernel.Sweep([rings])
    return reasons, sw.trapezoid_edges(), sw.area()


def road_sides(roads: list, radius: float = RADIUS, quad_segs: int = ROAD_QUAD_SEGS) -> list[tuple]:
    """What ``road_side`` gives for each of many roads, with one sweep over all of their buffers."""
    pieces = [kernel.line_buffer_pieces(parts, radius, quad_segs) for parts in roads]
    swept = many.sweep_rings([[[p] for p in found] for found in pieces])
    return [(float(area), edges, _centre_line(parts)) if found else (None, edges, np.empty((0, 4)))
            for parts, found, area, edges in zip(roads, pieces, swept.areas(), swept.outline_edges())]


def _odd_ground(trees: list) -> many.Sweeps:
    """The ground that an odd number of each tree's rings enclose."""
    return many.sweep_rings([[[kernel.close_ring(r) for part in parts for r in part if len(r)]] for parts in trees])


def repaired_sides(trees: list) -> tuple[np.ndarray, list[np.ndarray]]:
    """Areas and boundary edges of many repaired trees."""
    swept = _odd_ground(trees)
    return swept.areas(), swept.outline_edges()


def repaired_polygons(trees: list) -> list[list[list[np.ndarray]]]:
    """What ``kernel.rebuilt`` gives for each of many trees."""
    return _odd_ground(trees).all_polygons()


def _flat_list(values: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    offsets[1:] = np.cumsum([v.size for v in values])
    flat = np.concatenate([v.ravel() for v in values]) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=pa.float64()))


def _edges_by_row(col, n: int):
    """A list<double> column of flattened edges → (row index per edge, (k, 4) edges, edges per row)."""
    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    off = arr.offsets.to_numpy()
    vals = arr.values.to_numpy(zero_copy_only=False)
    flat = vals[off[0]:off[-1]].reshape(-1, 4)
    counts = (off[1:] - off[:-1]) // 4
    return np.repeat(np.arange(n), counts), flat, counts


def _ddl(df: DataFrame, keep: list[str], extra: str) -> str:
    fields = [f for f in df.schema.fields if f.name in keep]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + extra


def _with_arrow(df: DataFrame, fn, ddl: str) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, ddl)


# ---------------------------------------------------------------------------
# Road side
# ---------------------------------------------------------------------------

def road_regions(roads: DataFrame, radius: float = RADIUS, quad_segs: int = ROAD_QUAD_SEGS,
                 straight_edges: bool = True) -> DataFrame:
    """Add ``buf_area``, ``bedges`` (buffer edges) and ``csegs`` (centre line), flattened x0,y0,x1,y1.

    Without ``straight_edges``, ``bedges`` is left empty for roads that are one straight
    line. ``pair_overlaps`` then draws them, which is cheaper than copying them to every pair.
    """
    base = roads.withColumn("_lines", F.col("geom")["lines"]).drop("geom")
    keep = [c for c in base.columns if c != "_lines"]

    def run(batches):
        for batch in batches:
            column = batch.column("_lines")
            n = batch.num_rows
            areas, bed, seg = [None] * n, [np.empty(0)] * n, [np.empty(0)] * n
            straight, sizes, rings, lines = many.straight_buffers(column, radius, quad_segs)
            outlines = np.concatenate([rings[:, :-1], rings[:, 1:]], 2)
            for i, size, outline, line in zip(straight.tolist(), sizes.tolist(), outlines, lines):
                areas[i], seg[i] = size, line
                if straight_edges:
                    bed[i] = outline
            others = np.setdiff1d(np.arange(n), straight)
            bent = [(i, p) for i, p in zip(others.tolist(), line_parts(column.take(pa.array(others)))) if p is not None]
            for (i, _), side in zip(bent, road_sides([p for _, p in bent], radius, quad_segs)):
                areas[i], bed[i], seg[i] = side
            cols = [batch.column(k) for k in keep] + [pa.array(areas, type=pa.float64()), _flat_list(bed),
                                                     _flat_list(seg)]
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["buf_area", "bedges", "csegs"])

    return _with_arrow(base, run, _ddl(base, keep, ", buf_area double, bedges array<double>, csegs array<double>"))


# ---------------------------------------------------------------------------
# Tree side
# ---------------------------------------------------------------------------

REASONS = ("self_crossing", "collapsed", "ring_crossing", "overlapping_parts")


def tree_regions(trees: DataFrame, geom: str = "geom", edges: bool = True, keep_geom: bool = False,
                 faults: bool = True) -> DataFrame:
    """Add ``valid``, one ``is_<reason>`` flag per fault, ``rep_area`` (repaired area)
    and, when asked, ``tedges`` (the repaired tree as flattened winding-one edges).
    Null geometry gives nulls.  The geometry column is dropped unless kept.

    Without ``faults`` there is no ``valid`` and no flag. The repaired shapes are the same:
    a valid polygon, too, is the ground that an odd number of its rings enclose."""
    base = trees.withColumn("_polys", F.col(geom)["polygons"])
    if not keep_geom:
        base = base.drop(geom)
    keep = [c for c in base.columns if c != "_polys"]

    def run(batches):
        for batch in batches:
            column = batch.column("_polys")
            n = batch.num_rows
            mask = column.is_null().to_numpy(zero_copy_only=False)
            flags = {k: np.zeros(n, dtype=bool) for k in REASONS}
            valid, area, found, ends = many.faultless_polygons(column)
            ted = np.split(found, ends[1:-1])
            others = np.nonzero(~valid)[0]
            faulty = []
            for i, parts in zip(others.tolist(), polygon_parts(column.take(pa.array(others)))):
                if parts is None:
                    ted[i] = np.empty(0)
                    continue
                reasons = kernel.fast_validity(parts) if faults else REASONS
                if reasons:
                    faulty.append((i, parts))
                else:
                    valid[i], ted[i], area[i] = True, kernel.oriented_edges(parts), kernel.valid_topology(parts)[0]
                for k in reasons:
                    flags[k][i] = True
            for (i, _), size, outline in zip(faulty, *repaired_sides([parts for _, parts in faulty])):
                area[i], ted[i] = size, outline
            judged = {"valid": valid} | {f"is_{k}": flags[k] for k in REASONS} if faults else {}
            cols = [batch.column(k) for k in keep] + [pa.array(v, mask=mask) for v in (*judged.values(), area)]
            names = [*keep, *judged, "rep_area"]
            if edges:
                cols.append(_flat_list(ted))
                names.append("tedges")
            yield pa.RecordBatch.from_arrays(cols, names=names)

    extra = "".join(f", {k} boolean" for k in ("valid", *(f"is_{r}" for r in REASONS)) if faults) + ", rep_area double"
    if edges:
        extra += ", tedges array<double>"
    return _with_arrow(base, run, _ddl(base, keep, extra))


# ---------------------------------------------------------------------------
# Pairs
# ---------------------------------------------------------------------------

def _exact_pair(bedges: np.ndarray, tedges: np.ndarray) -> tuple[float, bool]:
    if not len(bedges) or not len(tedges):
        return 0.0, False
    area = kernel.Sweep([], [0, 1], edges=[bedges, tedges]).area()
    if area > 0:
        return area, True
    if kernel.Sweep([], [0], edges=[tedges]).area() <= 0:
        return 0.0, False
    return 0.0, kernel.segments_touch(bedges, tedges)


def _in_slices(measure, join, start: float, ia, ea, ib, eb, n: int, most: int = kernel.EDGE_PAIRS) -> np.ndarray:
    """Combine ``measure`` over slices of the second side, so that few edge pairs are held at a time."""
    out = np.full(n, start)
    for part in kernel.cuts(np.bincount(ia, minlength=n)[ib], most):
        first, last = np.searchsorted(ia, [ib[part][0], ib[part][-1] + 1])
        out = join(out, measure(ia[first:last], ea[first:last], ib[part], eb[part], n))
    return out


def _beside(ia: np.ndarray, ea: np.ndarray, ib: np.ndarray, eb: np.ndarray, n: int, margin: float, axis: int) -> np.ndarray:
    """Which edges of the second side reach the range that their pair's first side spans along an axis."""
    low, high = np.full(n, np.inf), np.full(n, -np.inf)
    np.minimum.at(low, ia, np.minimum(ea[:, axis], ea[:, axis + 2]))
    np.maximum.at(high, ia, np.maximum(ea[:, axis], ea[:, axis + 2]))
    b = np.minimum(eb[:, axis], eb[:, axis + 2]), np.maximum(eb[:, axis], eb[:, axis + 2])
    return (b[0] <= high[ib] + margin) & (b[1] >= low[ib] - margin)


def _overlap_areas(ia, ea, ib, eb, n: int) -> np.ndarray:
    """Overlap of both sides of every pair; only edges above, below or in the first side's range count."""
    near = _beside(ia, ea, ib, eb, n, 0.0, 0)
    return kernel.overlap_areas_oriented(ia, ea, ib[near], eb[near], n)


def _meet(ia, ea, ib, eb, some: np.ndarray) -> np.ndarray:
    """Which of the pairs in ``some`` have edges that touch, or one side inside the other."""
    n = len(some)
    a, b = np.nonzero(some[ia])[0], np.nonzero(some[ib])[0]
    found = np.zeros(n, dtype=bool)
    for (ix, ex), (iy, ey) in (((ia[a], ea[a]), (ib[b], eb[b])), ((ib[b], eb[b]), (ia[a], ea[a]))):
        first = np.searchsorted(ix, np.arange(n)).clip(max=max(len(ix) - 1, 0))
        if len(ix):
            found |= kernel.points_in_regions(iy, ey, ex[first, 0], ex[first, 1], n)
    near = _beside(ia[a], ea[a], ib[b], eb[b], n, 1e-9, 0) & _beside(ia[a], ea[a], ib[b], eb[b], n, 1e-9, 1)
    b = b[near]
    group, edges = np.concatenate([ia[a], ib[b]]), np.vstack([ea[a], eb[b]])
    low, high = np.minimum(edges[:, :2], edges[:, 2:]), np.maximum(edges[:, :2], edges[:, 2:])
    for x, y in many.near_pairs(group, low, high):
        across = (x < len(a)) != (y < len(a))
        x, y = x[across], y[across]
        found[group[x[kernel.contacts(edges[x], edges[y])]]] = True
    return found & some


def _pair_batch(batch: pa.RecordBatch, radius: float, quad_segs: int, keep: list[str]) -> pa.RecordBatch:
    n = batch.num_rows
    inner = radius * np.cos(np.pi / (2 * quad_segs))
    ia, ea, ca = _edges_by_row(batch.column("bedges"), n)
    ib, eb, cb = _edges_by_row(batch.column("tedges"), n)
    ic, ec, cc = _edges_by_row(batch.column("csegs"), n)
    areas = np.zeros(n)
    hits = np.zeros(n, dtype=bool)
    todo = (cb > 0) & (cc > 0)
    if np.any(todo):
        first = np.minimum(np.cumsum(cc) - cc, len(ec) - 1)
        origin = np.tile(ec[first, :2], 2)
        lb, lc = eb - origin[ib], ec - origin[ic]
        # edges farther from the centre line's box than the radius are farther from the line too
        near = _beside(ic, lc, ib, lb, n, radius + 1e-3, 0) & _beside(ic, lc, ib, lb, n, radius + 1e-3, 1)
        dist = _in_slices(kernel.segment_distances, np.minimum, np.inf, ic, lc, ib[near], lb[near], n)
        inside = kernel.points_in_regions(ib, lb, np.zeros(n), np.zeros(n), n)
        close = todo & ((dist <= radius + 1e-6) | inside)
        some = close[ia]
        ia, la = ia[some], ea[some] - origin[ia[some]]
        plain = np.nonzero(close & (ca == 0))[0]
        if len(plain):
            rings = many.straight_outlines(lc[first[plain]], radius, quad_segs)
            drawn = np.concatenate([rings[:, :-1], rings[:, 1:]], 2)
            ia = np.concatenate([ia, np.repeat(plain, drawn.shape[1])])
            order = np.argsort(ia, kind="stable")
            ia, la = ia[order], np.vstack([la, drawn.reshape(-1, 4)])[order]
        some = close[ib]
        ib, lb = ib[some], lb[some]
        area = _overlap_areas(ia, la, ib, lb, n) if len(ia) else np.zeros(n)
        # between the outline's inner and outer radius, only a clear overlap shows that both meet
        clear = close & ((dist < inner - 1e-6) | inside | (area > 1e-4))
        hits[clear] = True
        areas[clear] = np.maximum(area[clear], 0.0)
        for i in np.nonzero(close & ~clear)[0]:
            sides = [e[slice(*np.searchsorted(owner, [i, i + 1]))] for owner, e in ((ia, la), (ib, lb))]
            areas[i], hits[i] = _exact_pair(*sides)
    cols = [batch.column(k) for k in keep] + [pa.array(areas), pa.array(hits)]
    return pa.RecordBatch.from_arrays(cols, names=keep + ["overlap_area", "meets"])


def pair_overlaps(pairs: DataFrame, radius: float = RADIUS, quad_segs: int = ROAD_QUAD_SEGS) -> DataFrame:
    """For rows holding a road side (``bedges``, ``csegs``) and a tree side
    (``tedges``): the overlap area and whether they meet (touching counts).
    The edge columns are dropped."""
    keep = [c for c in pairs.columns if c not in ("bedges", "tedges", "csegs")]

    def run(batches):
        for batch in batches:
            yield _pair_batch(batch, radius, quad_segs, keep)

    return _with_arrow(pairs, run, _ddl(pairs, keep, ", overlap_area double, meets boolean"))


# ---------------------------------------------------------------------------
# Buffer reports
# ---------------------------------------------------------------------------

def buffer_measures(roads: DataFrame, radius: float = RADIUS, quad_segs: int = ROAD_QUAD_SEGS,
                    topology: bool = True) -> DataFrame:
    """Buffer area and hole count of each row's road geometry (nulls for null geometry)."""
    base = roads.withColumn("_lines", F.col("geom")["lines"]).drop("geom")
    keep = [c for c in base.columns if c != "_lines"]

    def run(batches):
        for batch in batches:
            lines = line_parts(batch.column("_lines"))
            n = batch.num_rows
            areas, holes, ok = np.zeros(n), np.zeros(n, dtype=np.int32), np.zeros(n, dtype=bool)
            for i, parts in enumerate(lines):
                if parts is None:
                    continue
                pieces, area, sw = buffer_of(parts, radius, quad_segs)
                if area is None:
                    continue
                areas[i], ok[i] = area, True
                if topology and sw is not None:
                    holes[i] = sw.topology()[1]
            cols = [batch.column(k) for k in keep] + [pa.array(areas, mask=~ok), pa.array(holes, mask=~ok)]
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["buf_area", "n_holes"])

    return _with_arrow(base, run, _ddl(base, keep, ", buf_area double, n_holes int"))


def buffer_geometries(roads: DataFrame, radius: float = RADIUS, quad_segs: int = ROAD_QUAD_SEGS) -> DataFrame:
    """Each road row with ``buf_area``, and its buffer as one merged outline in ``polygons`` (null for no geometry)."""
    from streetcanopy.functions.arrow_geom import rings_to_arrow

    base = roads.withColumn("_lines", F.col("geom")["lines"]).drop("geom")
    keep = [c for c in base.columns if c != "_lines"]

    def run(batches):
        for batch in batches:
            column, n = batch.column("_lines"), batch.num_rows
            areas, shapes = [None] * n, [None] * n
            straight, sizes, rings, _ = many.straight_buffers(column, radius, quad_segs)
            for i, size, ring in zip(straight.tolist(), sizes.tolist(), rings):
                areas[i], shapes[i] = size, [[ring]]
            others = np.setdiff1d(np.arange(n), straight)
            pieces = [kernel.line_buffer_pieces(p or [], radius, quad_segs) for p in line_parts(column.take(pa.array(others)))]
            swept = many.sweep_rings([[[p] for p in found] for found in pieces])
            for i, found, size, shape in zip(others.tolist(), pieces, swept.areas().tolist(), swept.all_polygons()):
                if found:
                    areas[i], shapes[i] = size, shape
            cols = [*[batch.column(k) for k in keep], pa.array(areas, pa.float64()), rings_to_arrow(shapes)]
            yield pa.RecordBatch.from_arrays(cols, [*keep, "buf_area", "polygons"])

    ddl = ", buf_area double, polygons array<array<array<struct<x: double, y: double>>>>"
    return _with_arrow(base, run, _ddl(base, keep, ddl))


def region_overlaps(pairs: DataFrame) -> DataFrame:
    """Overlap area of two winding-one regions per row (``bedges`` and ``tedges``).

    Vectorised per batch; areas within a nanometre² of zero are settled by
    the exact sweep, so shapes that merely touch give exactly 0.
    """
    keep = [c for c in pairs.columns if c not in ("bedges", "tedges")]

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            ia, ea, ca = _edges_by_row(batch.column("bedges"), n)
            ib, eb, cb = _edges_by_row(batch.column("tedges"), n)
            areas = np.zeros(n)
            if len(ea) and len(eb):
                first = np.minimum(np.concatenate([[0], np.cumsum(ca)[:-1]]), len(ea) - 1)
                ox, oy = ea[first, 0], ea[first, 1]

                def shift(idx, e):
                    return e - np.column_stack([ox[idx], oy[idx], ox[idx], oy[idx]])

                areas = _overlap_areas(ia, shift(ia, ea), ib, shift(ib, eb), n)
                sa = np.concatenate([[0], np.cumsum(ca)])
                sb = np.concatenate([[0], np.cumsum(cb)])
                slight = (np.abs(areas) < 1e-6) & (ca > 0) & (cb > 0)
                apart = slight & ~_meet(ia, shift(ia, ea), ib, shift(ib, eb), slight)
                areas[apart | (ca == 0) | (cb == 0)] = 0.0
                for i in np.nonzero(slight & ~apart)[0]:
                    areas[i] = kernel.Sweep([], [0, 1], edges=[ea[sa[i]:sa[i + 1]], eb[sb[i]:sb[i + 1]]]).area()
                areas = np.maximum(areas, 0.0)
            cols = [batch.column(k) for k in keep] + [pa.array(areas)]
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["overlap_area"])

    return _with_arrow(pairs, run, _ddl(pairs, keep, ", overlap_area double"))
