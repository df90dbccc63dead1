"""Street-view index and point/road matching against brute-force versions on built rows."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np

from streetcanopy.functions import crs as C
from streetcanopy.functions import kernel as K
from streetcanopy.operators.joins import points_in_point_buffers
from streetcanopy.plans.street_view import street_view_index
from streetcanopy.schema import POINTS, ROADS

TM35 = C.parse_proj4(3067, "+proj=utm +zone=35 +ellps=GRS80 +towgs84=0,0,0,0,0,0,0 +units=m +no_defs", "metre")
CATALOGUE = {3067: TM35}
T0 = datetime(2015, 6, 1)


def line(*pts):
    return ("LineString", [], [[(float(x), float(y)) for x, y in pts]], [])


def point(x, y):
    return ("Point", [(float(x), float(y))], [], [])


ROAD_ROWS = [
    (1, "Puistotie", "residential", False, T0, 3067, line((0, 0), (10, 0), (100, 0))),   # centroid (50, 0)
    (1, "Puistotie", "residential", False, T0, 3067, line((0, 0), (10, 0), (100, 0))),   # exact repeat
    (2, "  RANTATIE ", None, True, None, 3067, line((200, 200), (200, 200))),           # zero length
    (2, "Strandvägen", "primary", False, T0, 3067, line((300, 0), (340, 0))),            # shares ID 2
    (3, None, "footway", False, T0, 3067, None),                                        # no geometry
    (4, "Kuja", "cycleway", False, T0, 3067,
     ("MultiLineString", [], [[(1000.0, 1000.0), (1020.0, 1000.0)], [(1100.0, 1000.0), (1100.0, 1060.0)]], [])),
    (5, "Tie", "service", False, T0, 3067, line((5000, 5000), (5010, 5000))),           # far from points
    (6, "Polku", "footway", False, T0, 3067, line((50, 60), (50, 60.0000001))),
]

POINT_ROWS = [
    (10, "a" * 22, T0, T0, 3, 40.0, 3067, point(50, 29)),
    (10, "a" * 22, T0, T0, 3, 40.0, 3067, point(50, 29)),        # delivered twice
    (11, "b" * 22, T0, T0, 3, 0.0, 3067, point(80, 0)),          # 0 is a real score
    (12, "c" * 22, T0, T0, None, None, 3067, point(50, -10)),    # missing score
    (13, "d" * 22, T0, T0, 1, float("nan"), 3067, point(320, 5)),
    (14, "e" * 22, T0, T0, 2, 90.0, 3067, point(200, 229.99)),
    (15, "f" * 22, T0, T0, 2, 70.0, 3067, point(310, 25)),
    (16, "g" * 22, T0, T0, 2, 20.0, 3067, point(1067, 1016)),
    (17, "h" * 22, T0, T0, 2, 55.0, 3067, point(50, 30)),        # centroid (50, 60) on the east vertex
    (18, "i" * 22, T0, T0, 2, 65.0, 3067, point(-40, 0)),        # just out of reach of road 1
]


def brute_force(roads, points, radius=30.0):
    """Reference result: every distinct road row against every point, by polygon containment."""
    out = []
    roads = list({repr(r): r for r in roads}.values())
    distinct_points = {p[0]: p for p in points}
    matches: dict[int, set[int]] = {}
    for r in roads:
        g = r[6]
        if g is None:
            continue
        parts = [np.array(p) for p in g[2]]
        w = sum(float(np.sum(np.hypot(*np.diff(p, axis=0).T))) for p in parts)
        if w > 0:
            sx = sum(float(np.sum(np.hypot(*np.diff(p, axis=0).T) * (p[1:, 0] + p[:-1, 0]) / 2)) for p in parts)
            sy = sum(float(np.sum(np.hypot(*np.diff(p, axis=0).T) * (p[1:, 1] + p[:-1, 1]) / 2)) for p in parts)
            c = (sx / w, sy / w)
        else:
            verts = {tuple(v) for p in parts for v in p}
            c = (sum(v[0] for v in verts) / len(verts), sum(v[1] for v in verts) / len(verts))
        for pid, p in distinct_points.items():
            ring = K.point_buffer_ring(p[7][1][0][0], p[7][1][0][1], radius, 16)
            if inside_or_on(c, ring):
                matches.setdefault(r[0], set()).add(pid)
    for r in roads:
        scores = [distinct_points[pid][5] for pid in matches.get(r[0], ())]
        scores = [s for s in scores if s is not None and not math.isnan(s)]
        gsv = -1.0 if r[6] is None or not scores else sum(scores) / len(scores)
        out.append((r[0], r[1], r[2], gsv))
    return sorted(out, key=repr)


def inside_or_on(c, ring, tol=1e-9):
    x, y = c
    inside = False
    for (x0, y0), (x1, y1) in zip(ring[:-1], ring[1:]):
        cross = (x1 - x0) * (y - y0) - (y1 - y0) * (x - x0)
        if abs(cross) <= tol * 100 and min(x0, x1) - tol <= x <= max(x0, x1) + tol \
                and min(y0, y1) - tol <= y <= max(y0, y1) + tol:
            return True
        if (y0 > y) != (y1 > y) and x < x0 + (y - y0) * (x1 - x0) / (y1 - y0):
            inside = not inside
    return inside


def test_street_view_index_matches_brute_force(spark):
    roads = spark.createDataFrame(ROAD_ROWS, ROADS)
    points = spark.createDataFrame(POINT_ROWS, POINTS)
    got = street_view_index(roads, points, CATALOGUE).select("road_id", "street_name", "road_class", "gsv_gvi")
    got = sorted((tuple(r) for r in got.collect()), key=repr)
    want = brute_force(ROAD_ROWS, POINT_ROWS)
    assert len(got) == len(want) == 7
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert math.isclose(g[3], w[3], abs_tol=1e-9), (g, w)


def test_shared_ids_pool_their_points(spark):
    roads = spark.createDataFrame(ROAD_ROWS, ROADS)
    points = spark.createDataFrame(POINT_ROWS, POINTS)
    rows = street_view_index(roads, points, CATALOGUE).where("road_id = 2").collect()
    # road 2's zero-length version holds point 14, its other version point 15 (point 13 is NaN)
    assert sorted(r["gsv_gvi"] for r in rows) == [80.0, 80.0]


def test_grid_join_equals_all_pairs(spark):
    rng = np.random.default_rng(7)
    pts = [(int(i), float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(0, 400, size=(300, 2)))]
    pts += [(1000, 60.0, 60.0), (1001, None, 5.0)]  # on a cell corner; missing coordinate
    tgt = [(int(i), float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(0, 400, size=(200, 2)))]
    tgt += [(900, 60.0, 90.0)]  # exactly one radius north of point 1000
    pdf = spark.createDataFrame(pts, "point_id long, px double, py double")
    tdf = spark.createDataFrame(tgt, "road_id long, cx double, cy double")
    got = {(r[0], r[1]) for r in points_in_point_buffers(pdf, tdf, 30.0).select("point_id", "road_id").collect()}
    want = set()
    for pid, px, py in pts:
        if px is None or py is None:
            continue
        ring = K.point_buffer_ring(px, py, 30.0, 16)
        for rid, cx, cy in tgt:
            if math.hypot(cx - px, cy - py) <= 30.0 + 1e-6 and inside_or_on((cx, cy), ring, 1e-7):
                want.add((pid, rid))
    assert (1000, 900) not in want or (1000, 900) in got
    assert got == want
