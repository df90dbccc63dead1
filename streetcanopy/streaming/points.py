"""Streaming jobs over scored observation points as they arrive.

Points arrive as Parquet files in ingestion order.  Every job reads them
with Spark's file stream source, removes repeated ``point_id`` rows with the
streaming deduplication operator (its state lives in the checkpoint, so a
point delivered again in a later batch or after a restart is still seen
once), and publishes a table after each micro-batch.

Restarts resume from the checkpoint.  Per-batch outputs are written to a
folder named by the batch ID and overwritten when Spark replays a batch
after a failure, so a replay never counts a point twice.  No watermark is
set: a point is accepted however late its capture time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.functions.crs import Crs
from streetcanopy.plans.points import late_flag
from streetcanopy.plans.street_view import OUTPUT_COLUMNS, clean_score, point_road_matches
from streetcanopy.schema import POINTS
from streetcanopy.session import run_scratch
from streetcanopy.sources.layers import distinct_roads, load_layers, metric_points, network_srid


#: Bytes of waiting files that one micro-batch takes.
BATCH_BYTES = 1 << 30


def point_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scored points arriving as Parquet files under ``path``, read against the declared schema.

    ``path`` is a folder that receives files, or a glob naming them. Micro-batches are cut by
    size, so a backlog of many small files is not published once for each, unless a number of
    files is given.
    """
    reader = spark.readStream.schema(POINTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(path)


def stored_points(folder: str) -> str:
    """Glob naming a stored ``gvi_points.parquet`` (a file or a folder of part files) as a stream source."""
    return f"{folder.rstrip('/')}/gvi_points.parque[t]"


def _run(query_builder, checkpoint: str, batch_fn: Callable[[DataFrame, int], None] | None = None,
         sink_path: str | None = None, output_mode: str = "append") -> None:
    """Start one stream over everything available now and wait for it to finish."""
    writer = query_builder.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    writer.trigger(availableNow=True).start().awaitTermination()


# ---------------------------------------------------------------------------
# Street-view index kept current
# ---------------------------------------------------------------------------

def road_scores(roads: DataFrame, partials: DataFrame, road_id: str = "road_id") -> DataFrame:
    """Distinct road rows with ``gsv_gvi`` from summed per-batch (sum, count) partials."""
    totals = partials.groupBy(road_id).agg(F.sum("s").alias("_s"), F.sum("n").alias("_n"))
    scored = roads.join(totals, road_id, "left")
    gsv = (F.when(F.col("geom").isNull() | F.col("_n").isNull() | (F.col("_n") == 0), F.lit(-1.0))
           .otherwise(F.col("_s") / F.col("_n")))
    return scored.withColumn("gsv_gvi", gsv).drop("_s", "_n")


def street_view_index_stream(spark: SparkSession, roads: DataFrame, catalogue: dict[int, Crs], points: DataFrame,
                             out: str, checkpoint: str) -> str:
    """Keep the street-view index of ``roads`` current as ``points`` (a stream) arrive.

    Each micro-batch matches its new points to road centroids (a point's
    matches all fall in the batch that first delivers it), sums scores per
    road into ``out/partials/batch_id=N`` and republishes
    ``out/road_scores`` from all partials.  Returns the published path.

    A micro-batch is kept while it is used, as each further pass over it would
    read the files and update the stream's state once more.
    """
    srid = network_srid(roads, catalogue)
    rd = distinct_roads(roads)
    partial_root = f"{out}/partials"
    published = f"{out}/road_scores"

    def batch(df: DataFrame, batch_id: int) -> None:
        new = df.select("point_id", "srid", "geom", "Gvi_Mean").persist(StorageLevel.DISK_ONLY)
        pts = metric_points(new, catalogue, srid)
        pairs = point_road_matches(rd, pts, point_cols=("Gvi_Mean",))
        v = clean_score()
        partial = pairs.groupBy("road_id").agg(F.sum(v).alias("s"), F.count(v).alias("n"))
        partial.write.mode("overwrite").parquet(f"{partial_root}/batch_id={batch_id}")
        new.unpersist()
        partials = spark.read.parquet(partial_root).where(F.col("batch_id") <= batch_id)
        road_scores(rd, partials).write.mode("overwrite").parquet(published)

    _run(points.dropDuplicates(["point_id"]), checkpoint, batch)
    return published


def street_view_index_stream_job(spark: SparkSession, folder: str, stream_path: str | None = None,
                                 out: str | None = None) -> DataFrame:
    """Street-view index built by streaming the points table (or ``stream_path``) in arrival order."""
    layers = load_layers(spark, folder, points=False, trees=False)
    base = out or run_scratch(spark, "street_view_index_stream")
    src = point_stream(spark, stream_path or stored_points(folder))
    published = street_view_index_stream(spark, layers.roads, layers.catalogue, src, base, f"{base}/_checkpoint")
    return spark.read.parquet(published).select(*OUTPUT_COLUMNS)


# ---------------------------------------------------------------------------
# Clean point landing
# ---------------------------------------------------------------------------

LANDED_COLUMNS = ("point_id", "pano_id", "captured_at", "ingested_at", "Gvi_Mean")


def land_points(points: DataFrame, out: str) -> tuple[str, str]:
    """Append each new point once to ``out/points`` and log arrivals per batch.

    Two streams share the source: a deduplicating stream appends first
    arrivals through the exactly-once Parquet sink; a second logs how many
    rows of each point_id every batch brought, for ``n_copies``.
    """
    landed, arrivals = f"{out}/points", f"{out}/arrivals"
    _run(points.dropDuplicates(["point_id"]).select(*LANDED_COLUMNS, "geom", "srid", "n_images"),
         f"{out}/_checkpoint_points", sink_path=landed)

    def log(df: DataFrame, batch_id: int) -> None:
        df.groupBy("point_id").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
            f"{arrivals}/batch_id={batch_id}")

    _run(points.select("point_id"), f"{out}/_checkpoint_arrivals", log)
    return landed, arrivals


def landed_points(spark: SparkSession, landed: str, arrivals: str) -> DataFrame:
    """The clean point table with ``n_copies`` from the arrival log."""
    counts = spark.read.parquet(arrivals).groupBy("point_id").agg(F.sum("n").alias("n_copies"))
    return spark.read.parquet(landed).join(counts, "point_id", "left")


def points_ingest_stream_job(spark: SparkSession, folder: str, stream_path: str | None = None,
                             out: str | None = None) -> DataFrame:
    base = out or run_scratch(spark, "points_ingest_stream")
    src = point_stream(spark, stream_path or stored_points(folder))
    landed, arrivals = land_points(src, base)
    return landed_points(spark, landed, arrivals).select(*LANDED_COLUMNS, "n_copies")


# ---------------------------------------------------------------------------
# Monthly statistics kept current
# ---------------------------------------------------------------------------

MONTHLY_COLUMNS = ("capture_year", "capture_month", "n_points", "n_scored", "mean_gvi", "n_late")


def monthly_stream(points: DataFrame, out: str, checkpoint: str) -> str:
    """Streaming aggregate of distinct points per capture month, republished after each batch.

    The aggregate runs in complete mode (a month has one small state row and
    stays open forever), so each batch overwrites ``out/monthly`` with every
    month.
    """
    published = f"{out}/monthly"
    v = clean_score()
    agg = points.dropDuplicates(["point_id"]).groupBy(
        F.year("captured_at").alias("capture_year"), F.month("captured_at").alias("capture_month")
    ).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count(v).alias("n_scored"),
        F.avg(v).alias("mean_gvi"),
        F.sum(late_flag().cast("long")).alias("n_late"),
    )

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(published)

    _run(agg, checkpoint, publish, output_mode="complete")
    return published


def gvi_monthly_stream_job(spark: SparkSession, folder: str, stream_path: str | None = None,
                           out: str | None = None) -> DataFrame:
    base = out or run_scratch(spark, "gvi_monthly_stream")
    src = point_stream(spark, stream_path or stored_points(folder))
    published = monthly_stream(src, base, f"{base}/_checkpoint")
    return spark.read.parquet(published).select(*MONTHLY_COLUMNS)


__all__ = [
    "point_stream", "street_view_index_stream", "street_view_index_stream_job", "land_points", "landed_points",
    "points_ingest_stream_job", "monthly_stream", "gvi_monthly_stream_job",
]
