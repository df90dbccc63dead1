"""Streaming jobs: files arrive in batches, a stream stops and restarts, repeats count once."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from streetcanopy.plans.points import monthly_stats
from streetcanopy.plans.street_view import street_view_index
from streetcanopy.schema import POINTS, ROADS
from streetcanopy.streaming import points as S

from test_street_view import CATALOGUE, POINT_ROWS, ROAD_ROWS


def late_rows():
    # one point captured in 2010 and delivered in 2016, then delivered again
    old = (19, "j" * 22, datetime(2010, 5, 3), datetime(2016, 2, 1), 2, 35.0, 3067, ("Point", [(75.0, 5.0)], [], []))
    return [old, old]


def drop_file(spark, folder, name, rows):
    table = spark.createDataFrame(rows, POINTS).toArrow()
    pq.write_table(table, os.path.join(folder, name))


@pytest.fixture()
def arrivals(spark):
    folder = tempfile.mkdtemp(prefix="streetcanopy-arrivals-")
    out = tempfile.mkdtemp(prefix="streetcanopy-stream-out-")
    return folder, out


def close_rows(a, b):
    a = sorted(map(tuple, a), key=lambda r: repr(r[:-1]))
    b = sorted(map(tuple, b), key=lambda r: repr(r[:-1]))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:-1] == y[:-1]
        assert math.isclose(x[-1], y[-1], rel_tol=1e-12, abs_tol=1e-12), (x, y)


def test_street_view_stream_equals_batch_after_restart(spark, arrivals):
    folder, out = arrivals
    roads = spark.createDataFrame(ROAD_ROWS, ROADS)
    first, second = POINT_ROWS[:5], POINT_ROWS[:1] + POINT_ROWS[5:] + late_rows()
    drop_file(spark, folder, "part-0.parquet", first)
    ckpt = os.path.join(out, "_checkpoint")
    S.street_view_index_stream(spark, roads, CATALOGUE, S.point_stream(spark, folder, 1), out, ckpt)
    # stop, more files arrive, restart from the checkpoint
    drop_file(spark, folder, "part-1.parquet", second)
    published = S.street_view_index_stream(spark, roads, CATALOGUE, S.point_stream(spark, folder, 1), out, ckpt)
    # a rerun with nothing new changes nothing
    S.street_view_index_stream(spark, roads, CATALOGUE, S.point_stream(spark, folder, 1), out, ckpt)
    cols = ["road_id", "street_name", "road_class", "gsv_gvi"]
    got = spark.read.parquet(published).select(*cols).collect()
    everything = spark.createDataFrame(first + second, POINTS)
    want = street_view_index(roads, everything, CATALOGUE).select(*cols).collect()
    close_rows(got, want)


def test_monthly_stream_equals_batch(spark, arrivals):
    folder, out = arrivals
    rows = POINT_ROWS + late_rows()
    drop_file(spark, folder, "part-0.parquet", rows[:6])
    drop_file(spark, folder, "part-1.parquet", rows[3:])
    published = S.monthly_stream(S.point_stream(spark, folder, 1), out, os.path.join(out, "_checkpoint"))
    got = sorted(map(tuple, spark.read.parquet(published).select(*S.MONTHLY_COLUMNS).collect()))
    want_df = monthly_stats(spark.createDataFrame(rows, POINTS).dropDuplicates(["point_id"]))
    want = sorted(map(tuple, want_df.select(*S.MONTHLY_COLUMNS).collect()))
    assert [r[:4] + r[5:] for r in got] == [r[:4] + r[5:] for r in want]
    for g, w in zip(got, want):
        assert math.isclose(g[4], w[4], rel_tol=1e-12)
    assert any(r[0] == 2010 and r[5] == 1 for r in got)  # the late point keeps its old month open


def test_points_land_once_with_copy_counts(spark, arrivals):
    folder, out = arrivals
    drop_file(spark, folder, "part-0.parquet", POINT_ROWS[:4])
    landed, log = S.land_points(S.point_stream(spark, folder, 1), out)
    drop_file(spark, folder, "part-1.parquet", POINT_ROWS[:2] + late_rows())
    landed, log = S.land_points(S.point_stream(spark, folder, 1), out)
    table = S.landed_points(spark, landed, log)
    counts = {r["point_id"]: r["n_copies"] for r in table.collect()}
    assert table.count() == len(counts) == 4
    assert counts == {10: 4, 11: 1, 12: 1, 19: 2}


def test_backlog_of_small_files_is_taken_at_once(spark, arrivals):
    folder, out = arrivals
    for k, row in enumerate(POINT_ROWS[:4]):
        drop_file(spark, folder, f"part-{k}.parquet", [row])
    S.points_ingest_stream_job(spark, folder, stream_path=folder, out=out)
    assert len([name for name in os.listdir(os.path.join(out, "arrivals")) if name.startswith("batch_id=")]) == 1


def test_each_micro_batch_is_kept_while_it_is_scored(spark, arrivals, monkeypatch):
    folder, out = arrivals
    drop_file(spark, folder, "part-0.parquet", POINT_ROWS[:5])
    kept, convert = [], S.metric_points

    def watched(points, *rest):
        kept.append(points.storageLevel.useDisk)
        return convert(points, *rest)

    monkeypatch.setattr(S, "metric_points", watched)
    roads = spark.createDataFrame(ROAD_ROWS, ROADS)
    S.street_view_index_stream(spark, roads, CATALOGUE, S.point_stream(spark, folder), out, os.path.join(out, "_checkpoint"))
    assert kept == [True]
