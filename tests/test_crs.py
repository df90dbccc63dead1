"""Coordinate conversion: NumPy and Column forms agree and round-trip."""

from __future__ import annotations

import numpy as np
import pytest

from streetcanopy.functions import crs as C
from streetcanopy.schema import GEOM, POINTS

WGS84 = C.parse_proj4(4326, "+proj=longlat +datum=WGS84 +no_defs", "degree")
TM35 = C.parse_proj4(3067, "+proj=utm +zone=35 +ellps=GRS80 +towgs84=0,0,0,0,0,0,0 +units=m +no_defs", "metre")
GK25 = C.parse_proj4(3879, "+proj=tmerc +lat_0=0 +lon_0=25 +k=1 +x_0=25500000 +y_0=0 +ellps=GRS80 "
                           "+towgs84=0,0,0,0,0,0,0 +units=m +no_defs", "metre")
KKJ = C.parse_proj4(2393, "+proj=tmerc +lat_0=0 +lon_0=27 +k=1 +x_0=3500000 +y_0=0 +ellps=intl +units=m +no_defs",
                    "metre")
CATALOGUE = {c.srid: c for c in (WGS84, TM35, GK25, KKJ)}


def test_central_meridian_maps_to_false_easting():
    x, y = C.convert_np(WGS84, TM35, np.array([27.0]), np.array([60.0]))
    assert abs(x[0] - 500000.0) < 1e-6
    # northing of 60°N on the central meridian with k0 = 0.9996
    assert abs(y[0] - 6651411.19) < 0.05


def test_round_trip_between_grids():
    lon = np.array([24.5, 25.0, 25.9, 26.3])
    lat = np.array([60.1, 60.2, 60.35, 60.5])
    x, y = C.convert_np(WGS84, GK25, lon, lat)
    x2, y2 = C.convert_np(GK25, TM35, x, y)
    lon2, lat2 = C.convert_np(TM35, WGS84, x2, y2)
    assert np.max(np.abs(lon2 - lon)) < 1e-9 and np.max(np.abs(lat2 - lat)) < 1e-9


def test_other_datum_is_refused():
    with pytest.raises(C.CrsError):
        C.convert_np(KKJ, TM35, np.array([3500000.0]), np.array([6700000.0]))


def test_batch_reprojection_matches_numpy(spark):
    rows = [
        (1, "p", None, None, 1, 50.0, 4326, ("Point", [(24.9, 60.2)], [], [])),
        (2, "q", None, None, None, None, 4326, ("Point", [(25.4, 60.4)], [], [])),
        (3, "r", None, None, None, None, 4326, None),  # a missing geometry stays missing
    ]
    df = spark.createDataFrame(rows, POINTS)
    out = C.reproject_batches(df, CATALOGUE, 3067).orderBy("point_id").collect()
    ex, ey = C.convert_np(WGS84, TM35, np.array([24.9, 25.4]), np.array([60.2, 60.4]))
    for i in range(2):
        p = out[i]["geom"]["points"][0]
        assert abs(p["x"] - ex[i]) < 1e-6 and abs(p["y"] - ey[i]) < 1e-6
        assert out[i]["srid"] == 3067
    assert out[2]["geom"] is None
    assert df.schema["geom"].dataType == GEOM
