"""GeoJSON-lines reading: line numbers, malformed lines, geometry kinds, NaN and nulls."""

from __future__ import annotations

import math
import os
import tempfile

from streetcanopy.schema import POINTS, TREES, srid_of
from streetcanopy.sources.geojson import read_features

# made-up features for the test
POINT_LINES = [
    '{"type":"Feature","geometry":{"type":"Point","coordinates":[24.9,60.2]},"properties":{"point_id":1,'
    '"pano_id":"a","captured_at":"2015-06-01T10:20:30.123456","ingested_at":null,"n_images":3,"Gvi_Mean":NaN,'
    '"srid":4326}}',
    '{"type":"Feature","geometry":{"type":"Point","coordinates":[25.0,60.3]},"properties":{"point_id":2',
    '{"type":"Feature","geometry":null,"properties":{"point_id":3,"Gvi_Mean":12.5}}',
    '{"type":"Nope","geometry":null,"properties":{"point_id":4}}',
]


def write_lines(lines):
    folder = tempfile.mkdtemp(prefix="streetcanopy-geojson-")
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_points_with_malformed_lines(spark):
    rows, bad = read_features(spark, write_lines(POINT_LINES), POINTS, 4326)
    got = {r["line_no"]: r for r in rows.collect()}
    assert sorted(got) == [1, 3]
    assert sorted(r["line_no"] for r in bad.collect()) == [2, 4]
    first = got[1]
    assert math.isnan(first["Gvi_Mean"]) and first["ingested_at"] is None
    assert first["captured_at"].microsecond == 123456
    assert first["geom"]["kind"] == "Point" and first["geom"]["points"][0]["x"] == 24.9
    assert first["geom"]["lines"] == [] and first["srid"] == 4326
    assert got[3]["geom"] is None and got[3]["Gvi_Mean"] == 12.5
    assert srid_of(rows) == 4326


def test_polygon_kinds(spark):
    ring = "[[0,0],[1,0],[1,1],[0,0]]"
    lines = [
        '{"type":"Feature","geometry":{"type":"Polygon","coordinates":[' + ring + ']},'
        '"properties":{"tree_id":1,"map_sheet":"A07-011","cover_class":"tree_2_10m","survey_year":2018}}',
        '{"type":"Feature","geometry":{"type":"MultiPolygon","coordinates":[[' + ring + '],[' + ring + ']]},'
        '"properties":{"tree_id":2,"map_sheet":"A07-011","cover_class":"tree_2_10m","survey_year":2018}}',
    ]
    rows, bad = read_features(spark, write_lines(lines), TREES, 3879)
    got = {r["tree_id"]: r["geom"] for r in rows.collect()}
    assert bad.count() == 0
    assert got[1]["kind"] == "Polygon" and len(got[1]["polygons"]) == 1 and len(got[1]["polygons"][0][0]) == 4
    assert got[2]["kind"] == "MultiPolygon" and len(got[2]["polygons"]) == 2
