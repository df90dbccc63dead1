"""Connected stretches of green streets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.functions.measure import line_length
from streetcanopy.operators.components import component_ids
from streetcanopy.operators.overlay import box_pairs
from streetcanopy.plans.land_use import full_green_index
from streetcanopy.session import run_scratch
from streetcanopy.sources.layers import distinct_roads, load_layers

#: Streets whose lines come this close, in metres, count as touching.
GAP = 0.001


def road_edges(roads: DataFrame) -> DataFrame:
    """``road_id, x0, y0, x1, y1`` for every straight piece; a lone vertex is a piece without length."""
    parts = roads.select("road_id", F.explode("geom.lines").alias("line")).where(F.size("line") > 0)
    line, n = F.col("line"), F.greatest(F.size("line") - 1, F.lit(1))
    ends = F.arrays_zip(F.slice(line, 1, n).alias("a"), F.slice(line, F.least(F.size(line), F.lit(2)), n).alias("b"))
    pieces = parts.select("road_id", F.inline(ends))
    forward = F.struct("a.x", "a.y") <= F.struct("b.x", "b.y")
    first, last = F.when(forward, F.col("a")).otherwise(F.col("b")), F.when(forward, F.col("b")).otherwise(F.col("a"))
    return pieces.select("road_id", first["x"].alias("x0"), first["y"].alias("y0"), last["x"].alias("x1"), last["y"].alias("y1"))


def _distance(px: Column, py: Column, edge: list[Column]) -> Column:
    """From a point to a straight piece."""
    x0, y0, x1, y1 = edge
    dx, dy = x1 - x0, y1 - y0
    square = dx * dx + dy * dy
    along = F.when(square > 0, ((px - x0) * dx + (py - y0) * dy) / square).otherwise(0.0)
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(px - x0 - along * dx, py - y0 - along * dy)


def _side(px: Column, py: Column, edge: list[Column]) -> Column:
    x0, y0, x1, y1 = edge
    return F.signum((x1 - x0) * (py - y0) - (y1 - y0) * (px - x0))


def touching_roads(roads: DataFrame, gap: float = GAP, cell: float = 250.0) -> DataFrame:
    """Links ``a, b`` that connect all roads of ``roads(road_id, geom)`` which cross, touch or overlap.

    Roads that share a whole piece are linked to the smallest of them, and only that one
    meets others there. So many copies of a street make no pairs among themselves.
    """
    places = ["x0", "y0", "x1", "y1"]
    edges = road_edges(roads).groupBy(*places, "road_id").agg(F.lit(1).alias("one")).drop("one")
    least = edges.groupBy(*places).agg(F.min("road_id").alias("a"))
    copies = edges.join(least, places).where("road_id <> a").select("a", F.col("road_id").alias("b"))
    box = F.struct(
        (F.least("x0", "x1") - gap).alias("min_x"), (F.least("y0", "y1") - gap).alias("min_y"),
        (F.greatest("x0", "x1") + gap).alias("max_x"), (F.greatest("y0", "y1") + gap).alias("max_y"),
    )
    left = least.select("a", *places, box.alias("lbox"))
    right = left.select(F.col("a").alias("b"), *[F.col(c).alias(f"o{c}") for c in places], F.col("lbox").alias("rbox"))
    pairs = box_pairs(left, F.col("lbox"), right, F.col("rbox"), cell).where("a < b")
    p, q = [F.col(c) for c in places], [F.col(f"o{c}") for c in places]
    apart = F.least(_distance(p[0], p[1], q), _distance(p[2], p[3], q), _distance(q[0], q[1], p), _distance(q[2], q[3], p))
    crossing = (_side(p[0], p[1], q) * _side(p[2], p[3], q) < 0) & (_side(q[0], q[1], p) * _side(q[2], q[3], p) < 0)
    return copies.union(pairs.where(crossing | (apart <= gap)).select("a", "b")).distinct()


def green_corridors(index: DataFrame, roads: DataFrame, least: float = 30.0) -> DataFrame:
    """``road_id, corridor_id, n_roads, length_m`` for every road ID whose best ``comb_gvi`` is ``least`` or more.

    ``index`` has ``road_id, comb_gvi``, and ``roads`` the distinct road records. A
    corridor is named by its smallest road ID; roads without geometry stand alone.
    """
    green = index.groupBy("road_id").agg(F.max("comb_gvi").alias("best")).where(F.col("best") >= least).select("road_id")
    segments = roads.join(green, "road_id", "left_semi").select("road_id", "geom")
    lengths = segments.groupBy("road_id").agg(F.coalesce(F.sum(line_length(F.col("geom"))), F.lit(0.0)).alias("length"))
    linked = component_ids(touching_roads(segments)).withColumnRenamed("id", "road_id")
    placed = lengths.join(linked, "road_id", "left").withColumn("corridor_id", F.coalesce("component", "road_id"))
    sums = placed.groupBy("corridor_id").agg(F.count("*").alias("n_roads"), F.sum("length").alias("length_m"))
    return placed.select("road_id", "corridor_id").join(sums, "corridor_id").select("road_id", "corridor_id", "n_roads", "length_m")


def green_corridors_job(spark: SparkSession, folder: str, least: float = 30.0) -> DataFrame:
    """Corridors of green streets by the full index of all roads."""
    layers = load_layers(spark, folder)
    path = run_scratch(spark, "green-index")
    index = full_green_index(layers.roads, layers.points, layers.trees, layers.catalogue, keep_treeless=True)
    index.select("road_id", "comb_gvi").write.parquet(path)
    return green_corridors(spark.read.parquet(path), distinct_roads(layers.roads), least)
