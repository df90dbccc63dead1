"""The geometry column type and the declared schemas of the three map layers.

A geometry is one struct column::

    xy   = struct<x: double, y: double>
    geom = struct<kind: string, points: array<xy>,
                  lines: array<array<xy>>, polygons: array<array<array<xy>>>>

Only the array that fits ``kind`` is filled.  Polygons are part > ring >
vertex; rings are closed.  The layer's EPSG code travels in the ``srid``
column and, once a layer has been read through :func:`read_layer`, in the
geometry column's metadata as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

XY = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOM = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("points", T.ArrayType(XY)),
        T.StructField("lines", T.ArrayType(T.ArrayType(XY))),
        T.StructField("polygons", T.ArrayType(T.ArrayType(T.ArrayType(XY)))),
    ]
)

ROADS = T.StructType(
    [
        T.StructField("road_id", T.LongType()),
        T.StructField("street_name", T.StringType()),
        T.StructField("road_class", T.StringType()),
        T.StructField("oneway", T.BooleanType()),
        T.StructField("edited_at", T.TimestampNTZType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("geom", GEOM),
    ]
)
POINTS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("pano_id", T.StringType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("n_images", T.IntegerType()),
        T.StructField("Gvi_Mean", T.DoubleType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("geom", GEOM),
    ]
)
TREES = T.StructType(
    [
        T.StructField("tree_id", T.LongType()),
        T.StructField("map_sheet", T.StringType()),
        T.StructField("cover_class", T.StringType()),
        T.StructField("survey_year", T.IntegerType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("geom", GEOM),
    ]
)
SPATIAL_REFS = T.StructType(
    [
        T.StructField("srid", T.IntegerType()),
        T.StructField("auth_name", T.StringType()),
        T.StructField("crs_name", T.StringType()),
        T.StructField("proj4text", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("is_geographic", T.BooleanType()),
    ]
)

LAYER_SCHEMAS = {
    "road_segments": ROADS,
    "gvi_points": POINTS,
    "tree_cover": TREES,
    "spatial_refs": SPATIAL_REFS,
}

# Geometry kinds each layer accepts.
LAYER_KINDS = {
    "road_segments": ("LineString", "MultiLineString"),
    "gvi_points": ("Point",),
    "tree_cover": ("Polygon", "MultiPolygon"),
}


class SchemaError(ValueError):
    """A layer does not carry the columns or types it declares."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, cast to the declared types.

    Missing columns are an error; extra columns are dropped.  Casting keeps
    a timestamp stored with or without a zone as wall-clock ``timestamp_ntz``.
    """
    have = {f.name: f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise SchemaError(f"missing columns {missing}")
    cols = []
    for field in schema.fields:
        src = have[field.name]
        if src.dataType == field.dataType:
            cols.append(F.col(field.name))
        elif isinstance(field.dataType, T.TimestampNTZType) and isinstance(src.dataType, T.TimestampType):
            cols.append(F.to_timestamp_ntz(F.date_format(F.col(field.name), "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def with_srid(df: DataFrame, srid: int, geom: str = "geom") -> DataFrame:
    """Record the EPSG code in the geometry column's metadata."""
    return df.withMetadata(geom, {**df.schema[geom].metadata, "srid": int(srid)})


def srid_of(df: DataFrame, geom: str = "geom") -> int | None:
    meta = df.schema[geom].metadata
    return int(meta["srid"]) if "srid" in meta else None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored layer ``<folder>/<name>.parquet`` against its declared schema.

    A layer stored in few row groups gives few tasks. Set ``streetcanopy.layer.partitions``
    to deal its rows out to that many; by default they stay as they are stored.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if name in LAYER_SCHEMAS:
        df = conform(df, LAYER_SCHEMAS[name])
        partitions = spark.conf.get("streetcanopy.layer.partitions", None)
        df = df.repartition(int(partitions)) if partitions else df
    return df
