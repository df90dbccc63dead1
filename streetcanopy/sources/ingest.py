"""Layer intake: read raw layers against declared schemas, keep clean rows, quarantine the rest.

Every row gets exactly one outcome, the first that applies:

``repeat``          an identical earlier row exists (file order decides "earlier");
``null_geometry``   the geometry is missing;
``wrong_kind``      the geometry kind does not suit the layer, or the filled
                    array does not fit the kind;
``unknown_srid``    the EPSG code is not in the catalogue;
``bad_coordinate``  a non-finite coordinate, a line part under two vertices, or
                    a ring that is not closed or has under four vertices;
``bad_score``       points only: a score that is NaN or outside 0 to 100;
``kept``            anything else (invalid but well-formed polygons are kept).

Repeats are found without collecting any group: each row is tagged with its
position, the first position of every distinct row is a grouped minimum
(partial aggregation before the shuffle), and rows join back to it on the
whole row.  A row repeated a million times is one hot join key, which AQE's
skew-join handling splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.schema import LAYER_KINDS, read_table
from streetcanopy.session import output_path

LAYERS = ("road_segments", "gvi_points", "tree_cover")

# kind -> (filled array, exact part count or None for one or more)
KIND_SHAPES = {
    "Point": ("points", 1),
    "LineString": ("lines", 1),
    "MultiLineString": ("lines", None),
    "Polygon": ("polygons", 1),
    "MultiPolygon": ("polygons", None),
}


def _fits_kind(geom: Column, kinds: tuple[str, ...]) -> Column:
    """The kind is one the layer accepts and only its array is filled, with a fitting number of parts."""
    conds = []
    for kind in kinds:
        filled, parts = KIND_SHAPES[kind]
        others = [a for a in ("points", "lines", "polygons") if a != filled]
        size = F.size(geom[filled])
        fits = (size == parts) if parts else (size >= 1)
        for a in others:
            fits = fits & (F.coalesce(F.size(geom[a]), F.lit(0)) <= 0)
        conds.append((geom["kind"] == kind) & fits)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def _finite(p: Column) -> Column:
    def ok(v: Column) -> Column:
        return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))

    return p.isNotNull() & ok(p["x"]) & ok(p["y"])


def _bad_coordinate(geom: Column) -> Column:
    def bad_ring(r: Column) -> Column:
        closed = (r[0]["x"] == F.element_at(r, -1)["x"]) & (r[0]["y"] == F.element_at(r, -1)["y"])
        return (F.size(r) < 4) | ~F.coalesce(closed, F.lit(False))

    nonfinite = (
        F.exists(geom["points"], lambda p: ~_finite(p))
        | F.exists(geom["lines"], lambda part: F.exists(part, lambda p: ~_finite(p)))
        | F.exists(geom["polygons"], lambda part: F.exists(part, lambda r: F.exists(r, lambda p: ~_finite(p))))
    )
    short_line = F.exists(geom["lines"], lambda part: F.size(part) < 2)
    bad_rings = F.exists(geom["polygons"], lambda part: F.exists(part, bad_ring))
    return F.coalesce(nonfinite | short_line | bad_rings, F.lit(True))


def _bad_score(layer: str) -> Column:
    if layer != "gvi_points":
        return F.lit(False)
    v = F.col("Gvi_Mean")
    return v.isNotNull() & (F.isnan(v) | (v < 0) | (v > 100))


def classify_rows(df: DataFrame, layer: str, known_srids: list[int]) -> DataFrame:
    """Every row of ``df`` with its ``outcome`` (see the module notes)."""
    cols = df.columns
    tagged = df.withColumn("_row", F.struct(*[F.col(c) for c in cols])).withColumn(
        "_pos", F.monotonically_increasing_id())
    first = tagged.groupBy("_row").agg(F.min("_pos").alias("_first"))
    with_first = tagged.join(first, "_row", "inner")
    geom = F.col("geom")
    outcome = (
        F.when(F.col("_pos") != F.col("_first"), "repeat")
        .when(geom.isNull(), "null_geometry")
        .when(~_fits_kind(geom, LAYER_KINDS[layer]), "wrong_kind")
        .when(F.col("srid").isNull() | ~F.col("srid").isin(known_srids), "unknown_srid")
        .when(_bad_coordinate(geom), "bad_coordinate")
        .when(_bad_score(layer), "bad_score")
        .otherwise("kept")
    )
    return with_first.select(*cols, outcome.alias("outcome"))


def catalogue_srids(refs: DataFrame) -> list[int]:
    """EPSG codes listed in the catalogue (one for each coordinate system that exists)."""
    rows = refs.select("srid").where(F.col("srid").isNotNull()).distinct().collect()
    return sorted(int(r[0]) for r in rows)


def ingest_layers(spark: SparkSession, folder: str, out: str, layers: tuple[str, ...] = LAYERS) -> DataFrame:
    """Write each layer's rows split by outcome and return (layer, outcome, n_rows).

    Each layer is written once to ``out/<layer>`` partitioned by ``outcome``:
    ``outcome=kept`` is the clean table and the other partitions are the
    quarantine.  A rerun replaces the folder.
    """
    srids = catalogue_srids(read_table(spark, folder, "spatial_refs"))
    counts = []
    for layer in layers:
        target = f"{out.rstrip('/')}/{layer}"
        classify_rows(read_table(spark, folder, layer), layer, srids).write.mode("overwrite").partitionBy(
            "outcome").parquet(target)
        counts.append(spark.read.parquet(target).groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(layer).alias("layer"), "outcome", "n_rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def clean_layer(spark: SparkSession, out: str, layer: str) -> DataFrame:
    """The kept rows of one ingested layer."""
    return spark.read.parquet(f"{out.rstrip('/')}/{layer}").where(F.col("outcome") == "kept").drop("outcome")


def layer_ingest_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return ingest_layers(spark, folder, out or output_path(spark, "layer_ingest"))
