"""Layer intake: each built row gets the first outcome that applies."""

from __future__ import annotations

from datetime import datetime

from streetcanopy.schema import POINTS, ROADS, TREES
from streetcanopy.sources.ingest import classify_rows

T0 = datetime(2016, 1, 1)


def test_road_outcomes(spark):
    good = ("LineString", [], [[(0.0, 0.0), (1.0, 1.0)]], [])
    rows = [
        (1, "a", "residential", False, T0, 3067, good),
        (1, "a", "residential", False, T0, 3067, good),                              # repeat
        (2, "b", None, False, None, 3067, None),                                      # null geometry
        (3, "c", None, False, None, 3067, ("Point", [(0.0, 0.0)], [], [])),          # wrong kind
        (4, "d", None, False, None, 3067, ("LineString", [], [[(0.0, 0.0)], [(1.0, 1.0), (2.0, 2.0)]], [])),
        (5, "e", None, False, None, 9999, good),                                      # unknown srid
        (6, "f", None, False, None, 3067, ("LineString", [], [[(0.0, float("nan")), (1.0, 1.0)]], [])),
        (7, "g", None, False, None, 3067, ("MultiLineString", [], [[(0.0, 0.0)], [(1.0, 1.0), (2.0, 2.0)]], [])),
        (8, "h", None, False, None, 3067, ("MultiLineString", [], [[(5.0, 0.0), (1.0, 1.0)]], [])),
    ]
    out = {r["road_id"]: r["outcome"] for r in classify_rows(spark.createDataFrame(rows, ROADS), "road_segments",
                                                             [3067, 4326]).where("outcome <> 'repeat'").collect()}
    assert out == {1: "kept", 2: "null_geometry", 3: "wrong_kind", 4: "wrong_kind", 5: "unknown_srid",
                   6: "bad_coordinate", 7: "bad_coordinate", 8: "kept"}
    repeats = classify_rows(spark.createDataFrame(rows, ROADS), "road_segments", [3067]).where(
        "outcome = 'repeat'").count()
    assert repeats == 1


def test_point_scores_and_tree_rings(spark):
    pt = ("Point", [(25.0, 60.0)], [], [])
    points = [
        (1, "p", T0, T0, 1, None, 4326, pt),            # a missing score is allowed
        (2, "p", T0, T0, 1, float("nan"), 4326, pt),
        (3, "p", T0, T0, 1, 100.5, 4326, pt),
        (4, "p", T0, T0, 1, 0.0, 4326, pt),
    ]
    got = {r["point_id"]: r["outcome"] for r in classify_rows(spark.createDataFrame(points, POINTS), "gvi_points",
                                                              [4326]).collect()}
    assert got == {1: "kept", 2: "bad_score", 3: "bad_score", 4: "kept"}
    square = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]
    bow_tie = [(0.0, 0.0), (2.0, 2.0), (2.0, 0.0), (0.0, 2.0), (0.0, 0.0)]
    trees = [
        (1, "A07-011", "tree_2_10m", 2018, 3879, ("MultiPolygon", [], [], [[square]])),
        (2, "A07-011", "tree_2_10m", 2018, 3879, ("Polygon", [], [], [[bow_tie]])),    # invalid but well formed
        (3, "A07-011", "tree_2_10m", 2018, 3879, ("Polygon", [], [], [[square[:-1]]])),  # not closed
        (4, "A07-011", "tree_2_10m", 2018, 3879, ("Polygon", [], [], [[square[:3] + square[:1]]])),
    ]
    got = {r["tree_id"]: r["outcome"] for r in classify_rows(spark.createDataFrame(trees, TREES), "tree_cover",
                                                             [3879]).collect()}
    assert got == {1: "kept", 2: "kept", 3: "bad_coordinate", 4: "kept"}
