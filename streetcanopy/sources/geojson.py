"""Newline-delimited GeoJSON layers: one Feature per line, read against a declared schema.

Each line is ``{"type": "Feature", "geometry": {...}, "properties": {...}}``
with the geometry in the layer's own coordinates.  Reading keeps the work
in the JVM:

* lines are read as text; each line's number comes from the split it was
  read from (file name and start offset, both in the scan's ``_metadata``)
  and its position inside the split, so no task has to see the whole file;
* a line that is not JSON, not a Feature, or whose geometry does not parse
  is *malformed* and goes to a quarantine folder with its line number;
* properties parse with ``from_json`` under the declared schema, and the
  geometry's ``coordinates`` parse by geometry type into the library's
  geometry struct (unused arrays empty), with the EPSG code recorded in the
  column metadata and in ``srid``.

Doubles keep NaN (as Spark's JSON writer spells it, ``"NaN"``, or as the
bare token), timestamps keep their microseconds through the format below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetcanopy.schema import GEOM, XY, with_srid

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_OPTIONS = {"timestampNTZFormat": TIMESTAMP_FORMAT, "timestampFormat": TIMESTAMP_FORMAT,
                "allowNonNumericNumbers": "true"}


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` with its 1-based number, files taken in name order."""
    text = spark.read.text(path).select(
        "value", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"))
    splits = text.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    order = splits.select(
        "_file", "_start", "_first",
        (F.sum("_n").over(_split_order()) - F.col("_n")).alias("_before"))
    return text.join(order, ["_file", "_start"]).select(
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).alias("line_no"), F.col("value").alias("line"))


def _split_order():
    from pyspark.sql import Window

    # one row per input split: a small frame, ordered by file and offset
    return Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _xy(p: Column) -> Column:
    return F.struct(p[0].alias("x"), p[1].alias("y"))


def parse_geometry(geometry: Column) -> Column:
    """GeoJSON geometry text to the geometry struct; null for JSON null."""
    gtype = F.get_json_object(geometry, "$.type")
    coords = F.get_json_object(geometry, "$.coordinates")
    d1 = T.ArrayType(T.DoubleType())
    d2, d3 = T.ArrayType(d1), T.ArrayType(T.ArrayType(d1))
    d4 = T.ArrayType(d3)
    empty_pts = F.array().cast(T.ArrayType(XY))
    empty_lines = F.array().cast(T.ArrayType(T.ArrayType(XY)))
    empty_polys = F.array().cast(T.ArrayType(T.ArrayType(T.ArrayType(XY))))

    def geom(kind, pts=None, lines=None, polys=None):
        return F.struct(F.lit(kind).alias("kind"), (pts if pts is not None else empty_pts).alias("points"),
                        (lines if lines is not None else empty_lines).alias("lines"),
                        (polys if polys is not None else empty_polys).alias("polygons"))

    point = geom("Point", pts=F.array(_xy(F.from_json(coords, d1))))
    line = geom("LineString", lines=F.array(F.transform(F.from_json(coords, d2), _xy)))
    mline = geom("MultiLineString", lines=F.transform(F.from_json(coords, d3), lambda part: F.transform(part, _xy)))
    poly = geom("Polygon", polys=F.array(F.transform(F.from_json(coords, d3), lambda r: F.transform(r, _xy))))
    mpoly = geom("MultiPolygon", polys=F.transform(
        F.from_json(coords, d4), lambda part: F.transform(part, lambda r: F.transform(r, _xy))))
    return (F.when(gtype == "Point", point).when(gtype == "LineString", line)
            .when(gtype == "MultiLineString", mline).when(gtype == "Polygon", poly)
            .when(gtype == "MultiPolygon", mpoly))


def read_features(spark: SparkSession, path: str, schema: T.StructType, srid: int,
                  quarantine: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows under ``schema`` with ``line_no``, malformed lines) of a GeoJSON-lines layer.

    ``schema`` is the layer's declared schema; its ``geom`` column comes
    from the geometry, ``srid`` is set to the layer's code, every other
    column from the properties.  Malformed lines are written to
    ``quarantine`` when given.
    """
    props = T.StructType([f for f in schema.fields if f.name not in ("geom", "srid")])
    feature = T.StructType([T.StructField("type", T.StringType()), T.StructField("geometry", T.StringType()),
                            T.StructField("properties", props), T.StructField("_corrupt", T.StringType())])
    lines = numbered_lines(spark, path)
    options = {**JSON_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    parsed = lines.withColumn("_f", F.from_json("line", feature, options)).withColumn(
        "_g", parse_geometry(F.col("_f")["geometry"]))
    geometry_text = F.col("_f")["geometry"]
    good = (
        F.col("_f")["_corrupt"].isNull()
        & (F.col("_f")["type"] == "Feature")
        & F.col("_f")["properties"].isNotNull()
        & (F.lower(F.trim(geometry_text)).eqNullSafe(F.lit("null")) | geometry_text.isNull() | F.col("_g").isNotNull())
    )
    flagged = parsed.withColumn("_ok", F.coalesce(good, F.lit(False)))
    malformed = flagged.where(~F.col("_ok")).select("line_no", "line")
    if quarantine:
        malformed.write.mode("overwrite").parquet(quarantine)
        malformed = spark.read.parquet(quarantine)
    cols = []
    for f in schema.fields:
        if f.name == "geom":
            cols.append(F.col("_g").cast(GEOM).alias("geom"))
        elif f.name == "srid":
            cols.append(F.lit(srid).cast(f.dataType).alias("srid"))
        else:
            cols.append(F.col("_f")["properties"][f.name].cast(f.dataType).alias(f.name))
    rows = flagged.where(F.col("_ok")).select("line_no", *cols)
    return with_srid(rows, srid), malformed
