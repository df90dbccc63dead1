"""Export of scored roads as shapefile sets that GIS tools open, and the check by reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.functions import measure
from streetcanopy.plans import street_view
from streetcanopy.session import run_scratch
from streetcanopy.sources import shapefile
from streetcanopy.sources.layers import load_layers


def export_roads(spark: SparkSession, scored: DataFrame, out: str, prj: str) -> None:
    """Write scored roads (with geometry) as one shapefile set per partition under ``out``."""
    shapefile.register(spark)
    rows = scored.select("road_id", "street_name", "road_class", "gsv_gvi", "geom")
    rows.write.format(shapefile.FORMAT).options(shape="line", prj=prj).mode("append").save(out)


def read_roads(spark: SparkSession, out: str) -> DataFrame:
    return shapefile.read_layer(spark, out, keep_spaces="true")


def scored_roads_export_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the street-view index with geometry, read it back and describe each record's geometry."""
    layers = load_layers(spark, folder, trees=False)
    srid = layers.road_srid
    scored = street_view.street_view_index(layers.roads, layers.points, layers.catalogue)
    target = out or run_scratch(spark, "scored_roads_export")
    export_roads(spark, scored, target, shapefile.crs_wkt(layers.catalogue[srid]))
    back = read_roads(spark, target)
    return back.select(
        "road_id", "street_nam", "road_class", "gsv_gvi",
        F.coalesce(measure.n_vertices(F.col("geom")), F.lit(0)).cast("int").alias("n_vertices"),
        F.when(F.col("geom").isNotNull(), measure.line_length(F.col("geom"))).alias("length_m"),
    )
