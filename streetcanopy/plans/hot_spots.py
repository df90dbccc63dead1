"""Clusters of green and of grey streets (the Getis-Ord Gi* statistic)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.operators.neighbourhoods import neighbourhood_sums
from streetcanopy.plans.street_view import street_view_index
from streetcanopy.session import run_scratch
from streetcanopy.sources.layers import load_layers, with_centroids

SIGNIFICANT = 1.96


def hot_spots(scored: DataFrame, radius: float = 500.0) -> DataFrame:
    """``road_id, gsv_gvi, n_near, near_gvi, z, spot`` for rows of ``scored(road_id, gsv_gvi, cx, cy)``.

    ``z`` compares the scores within ``radius`` with what chance would give; it is null
    where all rows are neighbours or all scores are equal. Scores are taken relative to
    their mean, so a common amount added to them changes nothing.
    """
    n, mean, spread, low, high = scored.agg(
        F.count("*"), F.avg("gsv_gvi"), F.stddev_pop("gsv_gvi"), F.min("gsv_gvi"), F.max("gsv_gvi")
    ).first()
    near = neighbourhood_sums(scored.select("cx", "cy", (F.col("gsv_gvi") - F.lit(mean)).alias("value")), radius)
    k = F.col("n_near").cast("double")
    scale = F.lit(spread) * F.sqrt((n * k - k * k) / max(n - 1, 1))
    z = F.when((k < n) & F.lit(low != high), F.col("near_sum") / scale)
    spot = F.when(F.col("z") >= SIGNIFICANT, "hot").when(F.col("z") <= -SIGNIFICANT, "cold").otherwise("none")
    rows = scored.join(near, ["cx", "cy"]).withColumn("z", z)
    return rows.select("road_id", "gsv_gvi", "n_near", (F.col("near_sum") / k + F.lit(mean)).alias("near_gvi"), "z", spot.alias("spot"))


def street_view_hot_spots_job(spark: SparkSession, folder: str, radius: float = 500.0) -> DataFrame:
    """Hot and cold spots among the scored roads. The scores are stored first, as they are read three times."""
    layers = load_layers(spark, folder, trees=False)
    scored = with_centroids(street_view_index(layers.roads, layers.points, layers.catalogue).where("gsv_gvi <> -1"))
    path = run_scratch(spark, "scored-roads")
    scored.select("road_id", "gsv_gvi", "cx", "cy").write.parquet(path)
    return hot_spots(spark.read.parquet(path), radius)
