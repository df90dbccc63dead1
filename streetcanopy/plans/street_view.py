"""Street-view green index: points to scored road segments.

For each road segment, the street-view index (``gsv_gvi``) is the mean
green view score of the observation points whose 30 m buffer polygon holds
the segment's length-weighted centroid, or -1 when there is none.

Plan: points are converted to the network CRS with Column math, road
centroids are Column math, the match is a grid equi-join with an exact
polygon test, and the mean is a partial-then-final hash aggregation.  The
whole job is one lazy plan with no Python workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.functions.crs import Crs
from streetcanopy.operators.joins import points_in_point_buffers
from streetcanopy.session import output_path
from streetcanopy.sources.layers import distinct_roads, load_layers, metric_points, network_srid, with_centroids

RADIUS = 30.0
POINT_QUAD_SEGS = 16


def clean_score(value: str = "Gvi_Mean") -> F.Column:
    """A score with NaN turned into null, so means skip both."""
    v = F.col(value)
    return F.when(~F.isnan(v), v)


def point_road_matches(roads: DataFrame, points_metric: DataFrame, road_id: str = "road_id",
                       radius: float = RADIUS, quad_segs: int = POINT_QUAD_SEGS,
                       point_cols: tuple[str, ...] = ("Gvi_Mean", "captured_at")) -> DataFrame:
    """Distinct (point_id, road_id) pairs whose road centroid lies in the point's buffer.

    Road rows that share an ID pool their matches; repeated point rows (which
    are identical) give the pair once.  Carries ``point_cols`` of the point.
    """
    cents = with_centroids(roads.select(road_id, "geom")).select(road_id, "cx", "cy")
    pts = points_metric.select("point_id", "px", "py", *point_cols)
    pairs = points_in_point_buffers(pts, cents, radius, quad_segs)
    return pairs.select("point_id", road_id, *point_cols).dropDuplicates(["point_id", road_id])


def mean_scores(pairs: DataFrame, road_id: str = "road_id", value: str = "Gvi_Mean") -> DataFrame:
    """Unweighted mean score per road ID, skipping null and NaN."""
    return pairs.groupBy(road_id).agg(F.avg(clean_score(value)).alias("_mean"))


def street_view_index(roads: DataFrame, points: DataFrame, catalogue: dict[int, Crs], road_id: str = "road_id",
                      value: str = "Gvi_Mean", radius: float = RADIUS, quad_segs: int = POINT_QUAD_SEGS) -> DataFrame:
    """Every distinct road row with ``gsv_gvi`` attached (-1 when unscored).

    A road with null geometry, no matching point, or only missing scores
    gets -1.  Other columns pass through unchanged.
    """
    srid = network_srid(roads, catalogue)
    rd = distinct_roads(roads)
    pts = metric_points(points, catalogue, srid)
    pairs = point_road_matches(rd, pts, road_id, radius, quad_segs, point_cols=(value,))
    means = mean_scores(pairs, road_id, value)
    scored = rd.join(means, road_id, "left")
    gsv = F.when(F.col("geom").isNull(), F.lit(-1.0)).otherwise(F.coalesce(F.col("_mean"), F.lit(-1.0)))
    return scored.withColumn("gsv_gvi", gsv).drop("_mean").select(*rd.columns, "gsv_gvi")


OUTPUT_COLUMNS = ("road_id", "street_name", "road_class", "gsv_gvi")


def street_view_index_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Score the roads stored in ``folder``, write them (with geometry) and return the written rows.

    The scored layer replaces an earlier run at ``out`` (by default under the
    session's output folder).
    """
    layers = load_layers(spark, folder, trees=False)
    scored = street_view_index(layers.roads, layers.points, layers.catalogue)
    target = out or output_path(spark, "street_view_index", "scored_roads")
    scored.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*OUTPUT_COLUMNS)


def point_road_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct (point_id, road_id) whose road centroid lies in the point's 30 m buffer."""
    layers = load_layers(spark, folder, trees=False)
    srid = network_srid(layers.roads, layers.catalogue)
    pts = metric_points(layers.points, layers.catalogue, srid)
    return point_road_matches(distinct_roads(layers.roads), pts, point_cols=()).select("point_id", "road_id")
