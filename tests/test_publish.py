"""Published polygon layers and the index over layers at any place, under any names."""

from __future__ import annotations

import os

import numpy as np
import pytest
from streetcanopy.functions.crs import load_catalogue
from streetcanopy.plans import land_use
from streetcanopy.plans.land_use import Names, build_network


def test_failed_run_goes_on_from_its_last_table(spark, small, tmp_path):
    at = [f"{small}/{name}.parquet" for name in ("road_segments", "gvi_points", "tree_cover")]
    catalogue = load_catalogue(spark.read.parquet(f"{small}/spatial_refs.parquet"))
    with pytest.raises(Exception, match="no_such_score"):
        build_network(spark, *at, catalogue, str(tmp_path), Names(score="no_such_score"))
    pieces = {f.name: f.stat().st_mtime_ns for f in (tmp_path / "cover_pieces").iterdir()}
    assert not (tmp_path / "full_index").exists()
    index = build_network(spark, *at, catalogue, str(tmp_path), restart=True)
    assert pieces == {f.name: f.stat().st_mtime_ns for f in (tmp_path / "cover_pieces").iterdir()}
    assert index.count() == land_use.full_green_index_job(spark, small).count()
