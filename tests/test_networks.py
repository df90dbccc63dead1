"""Neighbourhood sums, connected streets and map tiles, each against a plain recount."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from streetcanopy.functions.measure import line_length
from streetcanopy.operators.components import component_ids
from streetcanopy.operators.neighbourhoods import disc_sums
from streetcanopy.plans import street_view
from streetcanopy.plans.corridors import green_corridors, touching_roads
from streetcanopy.plans.hot_spots import hot_spots, street_view_hot_spots_job
from streetcanopy.plans.map_tiles import HALF_WORLD, cut_edges, gvi_map_tiles_job

XY = "struct<x: double, y: double>"
ROADS = f"road_id long, geom struct<kind: string, points: array<{XY}>, lines: array<array<{XY}>>, polygons: array<array<array<{XY}>>>>"


def line(*points: tuple[float, float]) -> tuple:
    return ("LineString", [], [[(float(x), float(y)) for x, y in points]], [])


def smallest_members(links: list[tuple[int, int]]) -> dict[int, int]:
    root: dict[int, int] = {}

    def find(a: int) -> int:
        root.setdefault(a, a)
        while root[a] != a:
            a = root[a]
        return a

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {a: find(a) for a in root}


@pytest.mark.parametrize("scale", [1, 30])
def test_disc_sums_equal_all_distances(scale):
    """On a lattice many places lie exactly on the circle."""
    pick = np.random.default_rng(3)
    lattice = np.stack(np.meshgrid(np.arange(0, 60), np.arange(0, 40)), -1).reshape(-1, 2) * 10.0 / scale
    places = np.concatenate([lattice, pick.uniform(0, 700, (2000, 2))]) + [385_000, 6_672_000]
    values = np.stack([np.ones(len(places)), pick.normal(size=len(places))], 1)
    near = np.hypot(*(places[:, None] - places[None]).transpose(2, 0, 1)) <= 50
    found = disc_sums(places[:, 0], places[:, 1], values, np.arange(len(places)), 50.0)
    assert np.allclose(found, near @ values, atol=1e-8)


def test_hot_spots_equal_the_formula(spark, data_root):
    rows = [(k, float(g), float(x), float(y)) for k, (g, x, y) in enumerate(np.random.default_rng(1).uniform(0, 100, (300, 3)) * [1, 40, 40])]
    rows += [(900, 50.0, 1e6, 1e6), (901, 20.0, *rows[0][2:])]
    found = {r["road_id"]: r for r in hot_spots(spark.createDataFrame(rows, "road_id long, gsv_gvi double, cx double, cy double")).collect()}
    scores = np.array([r[1] for r in rows])
    n, m, s = len(rows), scores.mean(), scores.std()
    for road_id, _, x, y in rows:
        near = np.array([r[1] for r in rows if math.hypot(r[2] - x, r[3] - y) <= 500])
        k = len(near)
        z = (near.sum() - k * m) / (s * math.sqrt((n * k - k * k) / (n - 1)))
        row = found[road_id]
        assert (row["n_near"], row["spot"]) == (k, "hot" if z >= 1.96 else "cold" if z <= -1.96 else "none")
        assert row["z"] == pytest.approx(z) and row["near_gvi"] == pytest.approx(near.mean())
    alone = spark.createDataFrame(rows[:1], "road_id long, gsv_gvi double, cx double, cy double")
    assert [(r["z"], r["spot"]) for r in hot_spots(alone).collect()] == [(None, "none")]
    assert hot_spots(alone.limit(0)).count() == 0
    odd = f"{data_root}/odd"
    assert street_view_hot_spots_job(spark, odd).count() == street_view.street_view_index_job(spark, odd).where("gsv_gvi <> -1").count()


def test_components_of_chains_and_random_graphs(spark):
    pick = random.Random(4)
    links = [(k, k + 1) for k in range(300)] + [(k + 1000, k) for k in range(2000, 2100)] + [(9000, 9000)]
    links += [(5000 + pick.randrange(300), 5000 + pick.randrange(300)) for _ in range(250)] + [(7000, 7001 + k) for k in range(200)]
    pick.shuffle(links)
    found = component_ids(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == smallest_members(links) and len(found) == len(smallest_members(links))


def test_roads_link_where_they_cross_touch_or_overlap(spark):
    roads = [
        (1, line((0, 0), (100, 0))),
        (2, line((50, -10), (50, 10))),  # crosses 1
        (3, line((100, 0.0009), (100, 50))),  # ends just short of 1
        (4, line((100, 50.0011), (100, 90))),  # too far from 3
        (5, line((20, 0), (40, 0))),  # lies on 1
        (6, line((40, 0), (20, 0))),  # is 5 the other way round
        (7, line((200, 0), (200, 0))),  # a point on 8
        (8, line((190, -5), (210, 5))),
        (9, None),
        (10, line((0, 5), (49, 5))),  # near 2, not at it
        (10, line((900, 900), (901, 901))),
        (11, line((901, 901), (950, 901))),  # touches the other segment of 10
    ]
    frame = spark.createDataFrame(roads, ROADS)
    links = smallest_members([tuple(r) for r in touching_roads(frame).collect()])
    assert links == {1: 1, 2: 1, 3: 1, 5: 1, 6: 1, 7: 7, 8: 7, 10: 10, 11: 10}
    index = spark.createDataFrame([(k, 30.0 if k != 2 else 29.9) for k in range(1, 12)] + [(9, None)], "road_id long, comb_gvi double")
    found = {r["road_id"]: tuple(r)[1:] for r in green_corridors(index, frame).collect()}
    assert found.keys() == {1, *range(3, 12)}
    assert found[3] == (1, 4, pytest.approx(189.9991)) and found[9] == (9, 1, 0.0)
    assert found[4][:2] == (4, 1) and found[11][:2] == (10, 2)


def test_tiles_hold_the_whole_network_at_every_zoom(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    found = [r.asDict() for r in gvi_map_tiles_job(spark, folder, str(tmp_path)).collect()]
    assert len({(r["zoom"], r["tile_x"], r["tile_y"], r["gvi_class"]) for r in found}) == len(found)
    lengths = spark.read.parquet(f"{folder}/road_segments.parquet").distinct().select(line_length(F.col("geom"))).collect()
    whole = sum(r[0] or 0 for r in lengths)
    by_class = {z: {c: 0.0 for c in (None, *range(9))} for z in range(8, 15)}
    for r in found:
        by_class[r["zoom"]][r["gvi_class"]] += r["length_m"]
    for sums in by_class.values():
        assert sum(sums.values()) == pytest.approx(whole)
        assert list(sums.values()) == pytest.approx(list(by_class[8].values()))
    stored = spark.read.parquet(str(tmp_path)).where("zoom = 14").collect()
    for r in stored:
        x, y = np.array([p for part in r["lines"] for p in part]).T
        size = 2 * HALF_WORLD / 2**14
        assert ((x + HALF_WORLD) / size >= r["tile_x"] - 1e-6).all() and ((x + HALF_WORLD) / size <= r["tile_x"] + 1 + 1e-6).all()
        assert ((HALF_WORLD - y) / size >= r["tile_y"] - 1e-6).all() and ((HALF_WORLD - y) / size <= r["tile_y"] + 1 + 1e-6).all()


def test_edges_are_cut_at_grid_lines():
    start, end = np.array([[0.5, 0.5], [3.0, 1.0], [2.0, 2.0]]), np.array([[2.5, 0.5], [1.0, 1.0], [2.0, 2.0]])
    edge, a, b = cut_edges(start, end, 1.0)
    assert edge.tolist() == [0, 0, 0, 1, 1, 2]
    assert a.tolist() == [0, 0.25, 0.75, 0, 0.5, 0] and b.tolist() == [0.25, 0.75, 1, 0.5, 1, 1]
