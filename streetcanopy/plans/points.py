"""Jobs over the observation points: conversion, buffers, clean copy and capture statistics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.functions.measure import ring_signed_area
from streetcanopy.plans.street_view import clean_score, point_road_matches
from streetcanopy.session import output_path
from streetcanopy.sources.layers import distinct_roads, load_layers, metric_points, network_srid
from streetcanopy.schema import read_table

POINT_COLUMNS = ("point_id", "pano_id", "captured_at", "ingested_at", "n_images", "Gvi_Mean", "srid", "geom")


def late_flag() -> F.Column:
    """Ingested more than 365 days after capture."""
    return F.col("ingested_at") > F.col("captured_at") + F.expr("INTERVAL 365 DAYS")


def score_ok() -> F.Column:
    v = F.col("Gvi_Mean")
    return F.coalesce(v.isNotNull() & ~F.isnan(v) & (v >= 0) & (v <= 100), F.lit(False))


def distinct_points(points: DataFrame) -> DataFrame:
    """One row per point_id (its repeated rows are identical) with ``n_copies``.

    A grouped aggregate with map-side partial counts: a point delivered many
    times costs one partial row per task, not one row per copy.
    """
    others = [c for c in points.columns if c != "point_id"]
    return points.groupBy("point_id").agg(*[F.first(c).alias(c) for c in others],
                                          F.count(F.lit(1)).alias("n_copies"))


def reproject_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct point converted to the road network's CRS."""
    layers = load_layers(spark, folder, trees=False)
    srid = network_srid(layers.roads, layers.catalogue)
    pts = metric_points(layers.points.select("point_id", "srid", "geom"), layers.catalogue, srid)
    return pts.select("point_id", F.col("px").alias("x"), F.col("py").alias("y")).dropDuplicates(["point_id"])


def point_buffer_ring(x: F.Column, y: F.Column, radius: float = 30.0, quad_segs: int = 16) -> F.Column:
    """The regular ``4 * quad_segs``-gon around (x, y), one vertex due east, closed."""
    n = 4 * quad_segs
    step = 2 * math.pi / n
    return F.transform(
        F.sequence(F.lit(0), F.lit(n)),
        lambda k: F.struct(
            (x + F.lit(radius) * F.cos(F.when(k == n, 0).otherwise(k) * F.lit(-step))).alias("x"),
            (y + F.lit(radius) * F.sin(F.when(k == n, 0).otherwise(k) * F.lit(-step))).alias("y"),
        ),
    )


def buffer_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct point's 30 m buffer polygon: vertex count, area and bounds."""
    layers = load_layers(spark, folder, trees=False)
    srid = network_srid(layers.roads, layers.catalogue)
    pts = metric_points(layers.points.select("point_id", "srid", "geom"), layers.catalogue, srid)
    pts = pts.dropDuplicates(["point_id"]).withColumn("_ring", point_buffer_ring(F.col("px"), F.col("py")))
    xs = F.transform(F.col("_ring"), lambda p: p["x"])
    ys = F.transform(F.col("_ring"), lambda p: p["y"])
    return pts.select(
        "point_id",
        (F.size(F.array_distinct(F.col("_ring")))).cast("int").alias("n_vertices"),
        F.abs(ring_signed_area(F.col("_ring"))).alias("area"),
        F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"),
    )


# DuckDB statement of points_dedupe over the stored ``gvi_points`` table (repeated rows are identical).
POINTS_DEDUPE_SQL = """
SELECT point_id,
       any_value(pano_id) AS pano_id,
       any_value(captured_at) AS captured_at,
       any_value(Gvi_Mean) AS Gvi_Mean,
       count(*) AS n_copies,
       any_value(ingested_at > captured_at + INTERVAL 365 DAY) AS late,
       any_value(coalesce(Gvi_Mean IS NOT NULL AND NOT isnan(Gvi_Mean) AND Gvi_Mean BETWEEN 0 AND 100, false))
           AS score_ok
FROM gvi_points
GROUP BY point_id
"""


def points_dedupe_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clean observation table (each point once) and report copies, lateness and score checks."""
    pts = distinct_points(read_table(spark, folder, "gvi_points"))
    target = out or output_path(spark, "points_dedupe", "points_clean")
    pts.write.mode("overwrite").parquet(target)
    stored = spark.read.parquet(target)
    return stored.select("point_id", "pano_id", "captured_at", "Gvi_Mean", "n_copies",
                         late_flag().alias("late"), score_ok().alias("score_ok"))


def monthly_stats(points: DataFrame) -> DataFrame:
    """Per capture year and month of distinct points: counts, mean score and late arrivals."""
    v = clean_score()
    return points.groupBy(
        F.year("captured_at").alias("capture_year"), F.month("captured_at").alias("capture_month")
    ).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count(v).alias("n_scored"),
        F.avg(v).alias("mean_gvi"),
        F.sum(late_flag().cast("long")).alias("n_late"),
    )


# DuckDB statement of gvi_by_capture_month over the stored ``gvi_points`` table.
GVI_BY_CAPTURE_MONTH_SQL = """
WITH p AS (
    SELECT point_id,
           min(captured_at) AS captured_at,
           min(ingested_at) AS ingested_at,
           min(CASE WHEN isnan(Gvi_Mean) THEN NULL ELSE Gvi_Mean END) AS gvi
    FROM gvi_points
    GROUP BY point_id
)
SELECT CAST(year(captured_at) AS INTEGER) AS capture_year,
       CAST(month(captured_at) AS INTEGER) AS capture_month,
       count(*) AS n_points,
       count(gvi) AS n_scored,
       avg(gvi) AS mean_gvi,
       sum(CASE WHEN ingested_at > captured_at + INTERVAL 365 DAY THEN 1 ELSE 0 END) AS n_late
FROM p
GROUP BY 1, 2
"""


def gvi_by_capture_month_job(spark: SparkSession, folder: str) -> DataFrame:
    pts = read_table(spark, folder, "gvi_points").select("point_id", "captured_at", "ingested_at", "Gvi_Mean")
    return monthly_stats(pts.dropDuplicates(["point_id"]))


def distinct_panoramas_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and an estimate of distinct panoramas per capture year (HyperLogLog++)."""
    pts = read_table(spark, folder, "gvi_points")
    return pts.groupBy(F.year("captured_at").alias("capture_year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("pano_id", rsd=0.005).alias("n_panoramas"),
    )


def median_gvi_by_cell_approx_job(spark: SparkSession, folder: str, cell: float = 1000.0,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate median score of distinct scored points per 1 km cell."""
    layers = load_layers(spark, folder, trees=False)
    srid = network_srid(layers.roads, layers.catalogue)
    pts = metric_points(layers.points.select("point_id", "Gvi_Mean", "srid", "geom"), layers.catalogue, srid)
    pts = pts.dropDuplicates(["point_id"]).withColumn("_v", clean_score()).where(F.col("_v").isNotNull())
    return pts.groupBy(
        F.floor(F.col("px") / cell).cast("long").alias("cell_x"), F.floor(F.col("py") / cell).cast("long").alias("cell_y")
    ).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.percentile_approx("_v", 0.5, accuracy).alias("median_gvi"),
    )


def points_unmatched_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture year: points that score no road under the 30 m rule."""
    layers = load_layers(spark, folder, trees=False)
    srid = network_srid(layers.roads, layers.catalogue)
    pts = metric_points(layers.points, layers.catalogue, srid)
    matched = point_road_matches(distinct_roads(layers.roads), pts, point_cols=()).select("point_id").distinct()
    base = pts.select("point_id", "captured_at", "Gvi_Mean").dropDuplicates(["point_id"])
    flagged = base.join(matched.withColumn("_m", F.lit(True)), "point_id", "left")
    un = F.col("_m").isNull()
    v = clean_score()
    return flagged.groupBy(F.year("captured_at").alias("capture_year")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum(un.cast("long")).alias("n_unmatched"),
        (F.sum(un.cast("long")) / F.count(F.lit(1))).alias("share_unmatched"),
        F.avg(F.when(un, v)).alias("mean_gvi_unmatched"),
    )
