"""The class map of street greenness, cut into web-map tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.functions.arrow_geom import line_parts
from streetcanopy.functions.crs import Crs, convert_np
from streetcanopy.plans import classes
from streetcanopy.plans.reports import classify
from streetcanopy.plans.street_view import street_view_index
from streetcanopy.session import output_path, run_scratch, ship_package
from streetcanopy.sources.layers import load_layers

WEB_MERCATOR = 3857
HALF_WORLD = 20037508.342789244
ZOOMS = range(8, 15)


def cut_edges(start: np.ndarray, end: np.ndarray, size: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut straight edges at the lines of a square grid: ``edge, from, to`` for every piece, in shares of its edge."""
    edge, share = [np.repeat(np.arange(len(start)), 2)], [np.tile([0.0, 1.0], len(start))]
    for axis in (0, 1):
        a, b = start[:, axis] / size, end[:, axis] / size
        low, high = np.floor(np.minimum(a, b)) + 1, np.ceil(np.maximum(a, b)) - 1
        count = np.maximum(high - low + 1, 0).astype(np.int64)
        whose = np.repeat(np.arange(len(start)), count)
        line = low[whose] + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        edge.append(whose)
        share.append(np.clip((line - a[whose]) / (b - a)[whose], 0, 1))
    edge, share = np.concatenate(edge), np.concatenate(share)
    order = np.lexsort((share, edge))
    edge, share = edge[order], share[order]
    piece = np.flatnonzero((edge[1:] == edge[:-1]) & ((share[1:] > share[:-1]) | _lone(start, end)[edge[1:]]))
    return edge[piece], share[piece], share[piece + 1]


def _lone(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (start == end).all(1)


def _tiled_road(parts: list[np.ndarray], crs: Crs, web: Crs) -> Iterator[tuple]:
    """``zoom, tile_x, tile_y, length, lines`` for every tile with a part of the road."""
    parts = [p if len(p) > 1 else np.repeat(p, 2, 0) for p in parts if len(p)]
    if not parts:
        return
    flat = np.concatenate(parts)
    on_map = np.stack(convert_np(crs, web, flat[:, 0], flat[:, 1]), 1)
    inside = np.ones(len(flat) - 1, bool)
    inside[np.cumsum([len(p) for p in parts])[:-1] - 1] = False
    first = np.flatnonzero(inside)
    length = np.hypot(*(flat[first + 1] - flat[first]).T)
    if length.any():
        first, length = first[length > 0], length[length > 0]
    else:
        first, length = first[:1], length[:1]
    # counted from the upper left corner of the map, as tiles are
    corner = np.array([HALF_WORLD, -HALF_WORLD])
    start, end = ((on_map[k] + corner) * [1, -1] for k in (first, first + 1))
    edge, a, b = cut_edges(start, end, 2 * HALF_WORLD / 2 ** ZOOMS[-1])
    step = end - start
    middle = start[edge] + step[edge] * ((a + b) / 2)[:, None]
    finest = np.floor(middle / (2 * HALF_WORLD) * 2 ** ZOOMS[-1]).astype(np.int64)
    begins, ends = ((start[edge] + step[edge] * s[:, None]) * [1, -1] - corner for s in (a, b))
    for zoom in ZOOMS:
        tile = finest >> (ZOOMS[-1] - zoom)
        for x, y in np.unique(tile, axis=0):
            here = np.flatnonzero((tile == (x, y)).all(1))
            # a line goes on while the next piece starts where the last one ended
            breaks = np.flatnonzero((np.diff(here) != 1) | (begins[here[1:]] != ends[here[:-1]]).any(1)) + 1
            lines = [np.vstack([begins[run[:1]], ends[run]]) for run in np.split(here, breaks)]
            yield zoom, x, y, float((length[edge[here]] * (b - a)[here]).sum()), lines


def cut_to_tiles(roads: DataFrame, crs: Crs, web: Crs) -> DataFrame:
    """``zoom, tile_x, tile_y, road_id, gvi_class, length_m, lines`` for ``roads(road_id, gvi_class, geom)``.

    Lines are in web-map coordinates, lengths in metres of the roads' own. A road
    without length has its place in one tile of each zoom; null geometry has none.
    """
    ship_package(roads.sparkSession)
    xy = pa.struct([("x", pa.float64()), ("y", pa.float64())])
    types = [pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.list_(xy))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for k, parts in enumerate(line_parts(batch.column("lines"))):
                for *values, lines in _tiled_road(parts or [], crs, web):
                    rows.append(k)
                    out.append((*values, [[{"x": x, "y": y} for x, y in line.tolist()] for line in lines]))
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                kept = [batch.column(c).take(pa.array(rows)) for c in ("road_id", "gvi_class")]
                names = ["zoom", "tile_x", "tile_y", "length_m", "lines", "road_id", "gvi_class"]
                yield pa.RecordBatch.from_arrays([*columns, *kept], names)

    schema = "zoom int, tile_x long, tile_y long, length_m double, lines array<array<struct<x: double, y: double>>>, road_id long, gvi_class int"
    return roads.select("road_id", "gvi_class", F.col("geom")["lines"].alias("lines")).mapInArrow(cut, schema)


def tile_summary(tiles: DataFrame) -> DataFrame:
    """Roads and their length in each tile, by class."""
    keys = ["zoom", "tile_x", "tile_y", "gvi_class"]
    return tiles.groupBy(*keys).agg(F.count("*").alias("n_roads"), F.sum("length_m").alias("length_m"))


def gvi_map_tiles_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the roads of the nine-class map cut to tiles, stored by zoom, and sum up every tile."""
    layers = load_layers(spark, folder, trees=False)
    scored = run_scratch(spark, "scored-roads")
    street_view_index(layers.roads, layers.points, layers.catalogue).select("road_id", "gsv_gvi", "geom").write.parquet(scored)
    roads = spark.read.parquet(scored)
    classed = classify(roads, classes.exact_quantile_breaks(roads))
    target = out or output_path(spark, "gvi_map_tiles")
    tiles = cut_to_tiles(classed, layers.catalogue[layers.road_srid], layers.catalogue[WEB_MERCATOR])
    tiles.write.mode("overwrite").partitionBy("zoom").parquet(target)
    return tile_summary(spark.read.schema(tiles.schema).parquet(target))
