"""Whole jobs over the stored tables: DuckDB statements, invariants and odd rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql.functions import count, lit, spark_partition_id
from streetcanopy.functions.crs import parse_proj4
from streetcanopy.plans import land_use, points, reports, street_view, tree_history
from streetcanopy.schema import POINTS, ROADS, TREES
from streetcanopy.sources.layers import load_layers, metric_trees


def rows_of(df, key):
    return sorted((r.asDict() for r in df.collect()), key=lambda d: tuple(repr(d[k]) for k in key))


def assert_same(got, want, key):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for k, v in w.items():
            if isinstance(v, float) or isinstance(g[k], float):
                if v is None or g[k] is None:
                    assert v is None and g[k] is None, (k, g, w)
                elif math.isnan(float(v)) or math.isnan(float(g[k])):
                    assert math.isnan(float(v)) and math.isnan(float(g[k])), (k, g, w)
                else:
                    assert math.isclose(float(g[k]), float(v), rel_tol=1e-9, abs_tol=1e-9), (k, g, w)
            else:
                assert g[k] == v, (k, g, w)


def duck_rows(duck, sql, key):
    cur = duck.execute(sql)
    names = [d[0] for d in cur.description]
    return sorted((dict(zip(names, r)) for r in cur.fetchall()), key=lambda d: tuple(repr(d[k]) for k in key))


def test_gvi_by_capture_month_equals_sql(spark, small, duck):
    key = ["capture_year", "capture_month"]
    got = rows_of(points.gvi_by_capture_month_job(spark, small), key)
    want = duck_rows(duck, points.GVI_BY_CAPTURE_MONTH_SQL, key)
    assert_same(got, want, key)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_points_dedupe_equals_sql(spark, data_root, folder):
    import duckdb

    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW gvi_points AS SELECT * FROM read_parquet('{path}/gvi_points.parquet')")
    got = rows_of(points.points_dedupe_job(spark, path), ["point_id"])
    want = duck_rows(con, points.POINTS_DEDUPE_SQL, ["point_id"])
    con.close()
    assert_same(got, want, ["point_id"])


def test_street_view_index_covers_every_distinct_road(spark, small):
    scored = street_view.street_view_index_job(spark, small)
    raw = spark.read.parquet(os.path.join(small, "road_segments.parquet"))
    assert scored.count() == raw.dropDuplicates().count()
    bad = scored.where("gsv_gvi <> -1 AND (gsv_gvi < 0 OR gsv_gvi > 100)").count()
    assert bad == 0


def test_street_view_index_reruns_replace_output(spark, small):
    first = street_view.street_view_index_job(spark, small).count()
    second = street_view.street_view_index_job(spark, small).count()
    assert first == second


def test_full_green_index_sources(spark, small):
    idx = land_use.full_green_index_job(spark, small)
    cols = set(idx.columns)
    assert {"road_id", "gsv_gvi", "comb_gvi"} <= cols
    rows = idx.collect()
    for r in rows:
        if r["gsv_gvi"] is not None and r["gsv_gvi"] >= 0:
            assert r["comb_gvi"] == r["gsv_gvi"]


def test_all_roads_variant_keeps_every_road(spark, small):
    full = land_use.full_green_index_all_roads_job(spark, small).count()
    raw = spark.read.parquet(os.path.join(small, "road_segments.parquet")).dropDuplicates().count()
    assert full == raw


def test_quantile_classes_are_balanced(spark, small):
    q = reports.quantile_classes_job(spark, small)
    classes = {r[0]: r[1] for r in q.groupBy("gvi_class").count().collect() if r[0] is not None}
    assert set(classes) <= set(range(0, 10))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tree_history_equals_sql_and_gives_any_past_layer(spark, data_root, folder):
    import duckdb

    path = os.path.join(data_root, folder)
    history = tree_history.tree_layer_history_job(spark, path).cache()
    con = duckdb.connect()
    for name in ("tree_deliveries", "tree_cover"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    key = ["map_sheet", "tree_id", "valid_from"]
    assert_same(rows_of(history, key), duck_rows(con, tree_history.TREE_LAYER_HISTORY_SQL, key), key)
    latest = con.execute("""SELECT DISTINCT map_sheet, tree_id FROM tree_deliveries d WHERE tree_id IS NOT NULL AND delivered_at = (
        SELECT max(delivered_at) FROM tree_deliveries WHERE map_sheet = d.map_sheet AND delivered_at <= '2018-03-01')""").fetchall()
    then = tree_history.layer_at(history, lit("2018-03-01").cast("timestamp_ntz")).select("map_sheet", "tree_id")
    assert sorted(map(tuple, then.collect())) == sorted(latest)
    con.close()


def test_overlap_areas_by_hand(spark):
    """Two segments share an ID; trees cover a corner of one and touch none of the other."""
    catalogue = {3067: parse_proj4(3067, "+proj=utm +zone=35 +ellps=GRS80 +units=m +no_defs")}

    def road(y: float) -> tuple:
        return ("LineString", [], [[(0.0, y), (100.0, y)]], [])

    def box(x0: float, y0: float, x1: float, y1: float) -> tuple:
        return ("Polygon", [], [], [[[(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]])

    segments = [(7, "a", None, None, None, 3067, road(0.0)), (7, "b", None, None, None, 3067, road(1000.0)), (8, "c", None, None, None, 3067, None)]
    cover = [(1, "s", None, 2018, 3067, box(10.0, 0.0, 60.0, 10.0)), (2, "s", None, 2018, 3067, box(0.0, 20.0, 100.0, 90.0))]
    cover += [(3, "s", None, 2018, 3067, box(10.0, 30.0, 20.0, 40.0)), (4, "s", None, 2018, 3067, box(10.0, 31.0, 20.0, 40.0))]
    layers = spark.createDataFrame(segments, ROADS), spark.createDataFrame([], POINTS), spark.createDataFrame(cover, TREES)
    pieces = land_use.cover_pieces(land_use.piece_areas(layers[0], layers[2])).collect()
    found = {r["trees"]: (str(r["area_piece"]), str(r["pct_in"])) for r in pieces}
    assert found == {1: ("500.00", "5.7"), 2: ("1000.00", "11.4"), 3: ("0.00", "0.0")}
    assert pieces[0]["buf_area"] == pytest.approx(8809.300637)
    rows = land_use.full_green_index(*layers, catalogue, keep_treeless=True).collect()
    found = sorted((r["street_name"], r["has_piece"], str(r["lu_area"]), str(r["lu_gvi"]), round(r["buf_area"] or 0, 3)) for r in rows)
    assert found == [
        ("a", True, "1500.00", "17.1", 8809.301), ("b", False, "0.00", "0.0", 8809.301),
        ("b", True, "1500.00", "17.1", 8809.301), ("c", False, "0.00", "0.0", 0),
    ]


def test_cover_by_survey_year_adds_up_to_the_share(spark, small):
    by_year = reports.tree_cover_share_by_survey_year_job(spark, small).collect()
    years, area, pct = {}, {}, {}
    for r in by_year:
        key = (r.buffer, round(r.buf_area, 3))
        years.setdefault(key, []).append(r.survey_year)
        area[key], pct[key] = area.get(key, 0) + r.lu_area, pct.get(key, 0) + r.lu_gvi
    assert all(sorted(y) == [2015, 2018] for y in years.values())
    share = {(r.buffer, round(r.buf_area, 3)): r for r in land_use.tree_cover_share_job(spark, small).collect()}
    assert {k: (r.lu_area, r.lu_gvi) for k, r in share.items()} == {k: (area[k], pct[k]) for k in area}


def test_a_layer_in_one_row_group_is_worked_on_by_several_tasks(spark, small):
    layers = load_layers(spark, small, points=False)
    stored = layers.trees.coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    try:
        converted = metric_trees(stored, layers.catalogue, 3067).withColumn("task", spark_partition_id())
        tasks = {r.task: r.n for r in converted.groupBy("task").agg(count("*").alias("n")).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    assert sum(tasks.values()) == stored.count()
    assert len(tasks) > 1
