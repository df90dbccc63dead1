"""Loading the map layers of one region as DataFrames in a common metric CRS."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.functions import crs as crs_mod
from streetcanopy.functions import measure
from streetcanopy.schema import read_table


@dataclass
class Layers:
    """The raw layers of a region plus the parsed CRS catalogue."""

    roads: DataFrame
    points: DataFrame | None
    trees: DataFrame | None
    refs: DataFrame
    catalogue: dict[int, crs_mod.Crs]

    @property
    def road_srid(self) -> int:
        return network_srid(self.roads, self.catalogue)


def load_layers(spark: SparkSession, folder: str, points: bool = True, trees: bool = True,
                roads_table: str = "road_segments", points_table: str = "gvi_points",
                trees_table: str = "tree_cover", refs_table: str = "spatial_refs") -> Layers:
    """Read the layers stored as ``<folder>/<table>.parquet`` against their declared schemas."""
    refs = read_table(spark, folder, refs_table)
    catalogue = crs_mod.load_catalogue(refs)
    return Layers(
        roads=read_table(spark, folder, roads_table),
        points=read_table(spark, folder, points_table) if points else None,
        trees=read_table(spark, folder, trees_table) if trees else None,
        refs=refs,
        catalogue=catalogue,
    )


def network_srid(roads: DataFrame, catalogue: dict[int, crs_mod.Crs]) -> int:
    """The road layer's one CRS, which must be in metres (radii are metres)."""
    srids = crs_mod.layer_srids(roads)
    if len(srids) != 1:
        raise crs_mod.CrsError(f"road layer must use one CRS, found {srids}")
    srid = srids[0]
    if srid not in catalogue:
        raise crs_mod.CrsError(f"road CRS EPSG:{srid} is not in the catalogue")
    if not catalogue[srid].metric:
        raise crs_mod.CrsError(f"road CRS EPSG:{srid} is not in metres; buffer radii would be degrees")
    return srid


def distinct_roads(roads: DataFrame) -> DataFrame:
    """One row per distinct stored road row (exact repeats removed)."""
    return roads.dropDuplicates()


def metric_points(points: DataFrame, catalogue: dict[int, crs_mod.Crs], target_srid: int) -> DataFrame:
    """Points converted to the network CRS, with ``px, py`` columns.

    The conversion is one vectorised pass per Arrow batch (see
    :func:`streetcanopy.functions.crs.reproject_batches`); rows already in
    the target CRS pass unchanged.  ``px, py`` then are plain columns, so
    the joins on them compile to small generated code.
    """
    if points.isStreaming:
        conv = crs_mod.reproject_batches(points, catalogue, target_srid, check=False)
    else:
        srids = [s for s in crs_mod.layer_srids(points) if s != target_srid]
        conv = crs_mod.reproject_batches(points, catalogue, target_srid) if srids else points
    first = F.col("geom")["points"][0]
    return conv.withColumns({"px": first["x"], "py": first["y"]})


def spread(layer: DataFrame, key: str = "tree_id") -> DataFrame:
    """The same rows, dealt out by ``key`` to as many tasks as can run.

    A row group is read by one task, and a large layer may be stored in one. Work on
    every polygon takes far longer than moving the rows, so it comes after this.
    """
    return layer.repartition(key)


def metric_trees(trees: DataFrame, catalogue: dict[int, crs_mod.Crs], target_srid: int, tree_id: str = "tree_id") -> DataFrame:
    """Tree polygons converted to the network CRS (vertices converted, kind kept)."""
    crs_mod.require_conversions(trees, catalogue, target_srid)
    return crs_mod.reproject_batches(spread(trees, tree_id), catalogue, target_srid, check=False)


def with_centroids(roads: DataFrame) -> DataFrame:
    """Add ``length_m`` and the length-weighted centroid ``cx, cy`` of each road.

    The moments are materialised as one column first, so the optimiser keeps
    a single evaluation of the array aggregate per row.
    """
    m = F.col("_m")
    c = measure.centroid_from_moments(m)
    return (
        roads.withColumn("_m", measure.line_moments(F.col("geom")))
        .withColumns({"length_m": m["w"], "cx": c["x"], "cy": c["y"]})
        .drop("_m")
    )
