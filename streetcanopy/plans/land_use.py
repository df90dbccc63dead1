"""Land-use green index: road buffers against tree cover, and the full index.

For each road segment, the land-use index (``lu_gvi``) is the percentage of
its 30 m buffer under tree cover, summed over the (repaired) tree polygons
that meet the buffer, each piece rounded before summing.  The full index
takes the street-view score where there is one and the land-use score
otherwise, and records which it used.

Plan: trees are converted to the network CRS with Column math; candidate
road/tree pairs come from a grid box join; exact overlap areas are computed
per pair in Arrow-batched Python tasks; sums and the final attach are hash
aggregations and equi-joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.functions.crs import Crs, load_catalogue
from streetcanopy.functions.measure import bounds
from streetcanopy.operators import overlay
from streetcanopy.plans import street_view
from streetcanopy.schema import read_table
from streetcanopy.session import is_complete, output_path, run_scratch, ship_package
from streetcanopy.sources import shapefile
from streetcanopy.sources.layers import distinct_roads, load_layers, metric_trees, network_srid

RADIUS = overlay.RADIUS


def shape_key(geom: str = "geom") -> F.Column:
    """A checksum that tells segments apart which share a road ID."""
    return F.xxhash64(geom)


def road_versions(roads: DataFrame, road_id: str = "road_id") -> DataFrame:
    """Distinct (road_id, geometry) with ``n_rows``: how many distinct road rows carry them."""
    versions = distinct_roads(roads).groupBy(road_id, "geom").agg(F.count(F.lit(1)).alias("n_rows"))
    return versions.withColumn("shape", shape_key())


def tree_layer(trees: DataFrame, catalogue: dict[int, Crs], srid: int, tree_id: str = "tree_id",
               extra: tuple[str, ...] = ()) -> DataFrame:
    """Trees in the network CRS: ID, extra columns and geometry."""
    return metric_trees(trees.select(tree_id, *extra, "srid", "geom"), catalogue, srid, tree_id).drop("srid")


def piece_areas(roads: DataFrame, trees_metric: DataFrame, road_id: str = "road_id", tree_id: str = "tree_id",
                extra: tuple[str, ...] = (), radius: float = RADIUS, cell: float = overlay.PAIR_CELL) -> DataFrame:
    """Unrounded overlap of every meeting (road version, tree) pair.

    Columns: road_id, n_rows, buf_area, tree_id, extra..., rep_area, overlap_area.
    Touching pairs are kept with area 0; null or empty geometries meet nothing.
    """
    versions = road_versions(roads, road_id).withColumn("_rbox", overlay.road_boxes(F.col("geom"), radius))
    left = overlay.road_regions(versions, radius, overlay.ROAD_QUAD_SEGS, straight_edges=False)
    trees_boxed = trees_metric.select(tree_id, *extra, "geom").withColumn("_tbox", bounds(F.col("geom")))
    right = overlay.tree_regions(trees_boxed, faults=False)
    pairs = overlay.box_pairs(left.withColumnRenamed("_rbox", "_lb"), F.col("_lb"),
                              right.withColumnRenamed("_tbox", "_rb"), F.col("_rb"), cell).drop("_lb", "_rb")
    measured = overlay.pair_overlaps(pairs, radius, overlay.ROAD_QUAD_SEGS)
    return measured.where(F.col("meets")).drop("meets")


def round_half_away(col, places: int, precision: int = 20):
    """Round a double to ``places`` decimals, halves away from zero, as decimal."""
    return F.round(col.cast("decimal(38,12)"), places).cast(f"decimal({precision},{places})")


def cover_pieces(pieces: DataFrame, road_id: str = "road_id", tree_id: str = "tree_id",
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct road row and tree that meet: trees, buffer, buf_area, area_piece, pct_in, extra."""
    copies = pieces.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("n_rows"))))
    return copies.select(
        F.col(tree_id).alias("trees"),
        F.col(road_id).alias("buffer"),
        F.col("buf_area"),
        round_half_away(F.col("overlap_area"), 2).alias("area_piece"),
        round_half_away(F.col("overlap_area") / F.col("buf_area") * 100, 1).alias("pct_in"),
        *extra,
    )


def tree_cover_share(pieces_table: DataFrame) -> DataFrame:
    """Sum rounded pieces per (buffer, buf_area): lu_area and lu_gvi.

    Where the pieces carry the ``shape`` of their road, ``shapes`` lists those summed.
    """
    shapes = [F.collect_set("shape").alias("shapes")] if "shape" in pieces_table.columns else []
    return pieces_table.groupBy("buffer", "buf_area").agg(
        F.sum("area_piece").cast("decimal(20,2)").alias("lu_area"),
        F.sum("pct_in").cast("decimal(20,1)").alias("lu_gvi"),
        *shapes,
    )


def combine_indices(df: DataFrame) -> DataFrame:
    """comb_gvi = lu_gvi when gsv_gvi is -1, else gsv_gvi; gvi_source says which."""
    fallback = F.col("gsv_gvi") == -1
    return df.withColumns({
        "comb_gvi": F.when(fallback, F.col("lu_gvi").cast("double")).otherwise(F.col("gsv_gvi")),
        "gvi_source": F.when(fallback, F.lit("land_use")).otherwise(F.lit("gsv")),
    })


def attach_tree_cover(scored: DataFrame, share: DataFrame, road_id: str = "road_id", keep_treeless: bool = False,
                      radius: float = RADIUS) -> DataFrame:
    """Join cover sums to scored roads by road ID; treeless roads are dropped unless kept.

    Kept treeless roads get lu_area 0.00, lu_gvi 0.0 and their own buffer area (null
    for null geometry), and ``has_piece`` is false. That holds for each segment without
    a tree, also where another segment with its ID has some; the sums must then come
    with their ``shapes``.
    """
    s = share.withColumnRenamed("buffer", road_id)
    if not keep_treeless:
        return scored.join(s.drop("shapes"), road_id, "inner")
    found = F.struct(F.col("buf_area").alias("sum_area"), "lu_area", "lu_gvi", F.lit(True).alias("has_piece"))
    sums = s.groupBy(road_id).agg(F.collect_list(found).alias("_sums"), F.flatten(F.collect_list("shapes")).alias("_shapes"))
    none = F.struct(F.lit(None).cast("double").alias("sum_area"), F.lit(0).cast("decimal(20,2)").alias("lu_area"),
                    F.lit(0).cast("decimal(20,1)").alias("lu_gvi"), F.lit(False).alias("has_piece"))
    own = F.coalesce(F.array_contains("_shapes", shape_key()), F.lit(False))
    of_id = F.coalesce("_sums", F.array().cast(sums.schema["_sums"].dataType))
    rows = scored.join(sums, road_id, "left").select(
        *scored.columns, F.inline(F.when(own, of_id).otherwise(F.concat(of_id, F.array(none)))))
    bare = rows.withColumn("_geom", F.col("geom")).withColumn("geom", F.when(~F.col("has_piece"), F.col("geom")))
    measured = overlay.buffer_measures(bare, radius, overlay.ROAD_QUAD_SEGS, topology=False)
    return measured.withColumn("buf_area", F.coalesce("sum_area", "buf_area")).withColumnRenamed("_geom", "geom").drop(
        "sum_area", "n_holes")


INDEX_COLUMNS = ("road_id", "street_name", "road_class", "gsv_gvi", "buf_area", "lu_area", "lu_gvi",
                 "comb_gvi", "gvi_source")


def full_green_index(roads: DataFrame, points: DataFrame, trees: DataFrame, catalogue: dict[int, Crs],
                     keep_treeless: bool = False, radius: float = RADIUS) -> DataFrame:
    """Scored roads with tree-cover sums and the combined index (lazy, one plan)."""
    srid = network_srid(roads, catalogue)
    pieces = piece_areas(roads, tree_layer(trees, catalogue, srid), radius=radius)
    return index_of_pieces(roads, points, pieces, catalogue, keep_treeless, radius)


def index_of_pieces(roads: DataFrame, points: DataFrame, pieces: DataFrame, catalogue: dict[int, Crs],
                    keep_treeless: bool = False, radius: float = RADIUS) -> DataFrame:
    """The full index of ``roads`` whose overlaps with trees are known (``pieces``, as from ``piece_areas``)."""
    scored = street_view.street_view_index(roads, points, catalogue)
    share = tree_cover_share(cover_pieces(pieces, extra=("shape",) if keep_treeless else ()))
    return combine_indices(attach_tree_cover(scored, share, keep_treeless=keep_treeless, radius=radius))


# ---------------------------------------------------------------------------
# Jobs over stored layers
# ---------------------------------------------------------------------------

def write_pieces(pieces: DataFrame, target: str) -> None:
    """Store the pieces by buffer, trees and share.

    Sorting reads its input twice, so the pieces are computed into a first table
    and the sort works on that.
    """
    spark = pieces.sparkSession
    unsorted = run_scratch(spark, "cover-pieces")
    pieces.write.parquet(unsorted)
    spark.read.schema(pieces.schema).parquet(unsorted).orderBy("buffer", "trees", F.desc("pct_in")).write.mode(
        "overwrite").parquet(target)


def cover_pieces_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the cover-pieces table, sorted by buffer, trees and pct_in descending, and return it."""
    layers = load_layers(spark, folder, points=False)
    srid = network_srid(layers.roads, layers.catalogue)
    pieces = cover_pieces(piece_areas(layers.roads, tree_layer(layers.trees, layers.catalogue, srid)))
    target = out or output_path(spark, "cover_pieces", "pieces")
    write_pieces(pieces, target)
    return spark.read.parquet(target)


def buffer_tree_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (road_id, tree_id) pairs whose buffer meets the repaired tree."""
    layers = load_layers(spark, folder, points=False)
    srid = network_srid(layers.roads, layers.catalogue)
    pieces = piece_areas(layers.roads, tree_layer(layers.trees, layers.catalogue, srid))
    return pieces.select("road_id", "tree_id").distinct()


def tree_cover_share_job(spark: SparkSession, folder: str) -> DataFrame:
    layers = load_layers(spark, folder, points=False)
    srid = network_srid(layers.roads, layers.catalogue)
    return tree_cover_share(cover_pieces(piece_areas(layers.roads, tree_layer(layers.trees, layers.catalogue, srid))))


@dataclass(frozen=True)
class Names:
    """What the caller's layers call the columns that the index needs."""

    road_id: str = "road_id"
    tree_id: str = "tree_id"
    point_id: str = "point_id"
    score: str = "Gvi_Mean"


def read_location(spark: SparkSession, location: str, layer_format: str) -> DataFrame:
    """A layer with the EPSG code of its coordinates in ``_crs``.

    Shapefiles state it in their own files; tables hold it in a column ``srid``.
    """
    if layer_format == "shapefile":
        return shapefile.read_layer(spark, location, srid_column="_crs")
    return spark.read.format(layer_format).load(location).withColumn("_crs", F.col("srid"))


def build_network(spark: SparkSession, roads: str, points: str, trees: str, catalogue: dict[int, Crs], out_dir: str,
                  names: Names = Names(), tables: tuple[str, str, str] = ("road_buffers", "cover_pieces", "full_index"),
                  layer_format: str = "parquet", restart: bool = False) -> DataFrame:
    """Full green index of the layers at three locations, in stored stages.

    The result has one row for each distinct road record and tree-cover sum with its
    ID: all attributes of the road, ``gsv_gvi``, ``buffer`` (the road ID), ``buf_area``,
    ``lu_area``, ``lu_gvi``, ``comb_gvi``, ``gvi_source`` and the road's ``geom``.

    Three tables are written under ``out_dir``: the road buffers with their outlines,
    the cover pieces, and the index. A run replaces all of them. With ``restart`` it
    keeps those that an earlier run finished, and goes on from there.
    """
    def layer(location: str, **columns: str) -> DataFrame:
        kept = [F.col(c).alias(alias) for alias, c in columns.items()]
        return read_location(spark, location, layer_format).select(*kept, F.col("_crs").alias("srid"), "geom")

    def stage(table: str, write) -> DataFrame:
        path = f"{out_dir.rstrip('/')}/{table}"
        if not (restart and is_complete(spark, path)):
            write(path)
        return spark.read.parquet(path)

    source = read_location(spark, roads, layer_format)
    attributes = [c for c in source.columns if c not in ("geom", "_crs")]
    segments = source.select(F.struct(*attributes).alias("attributes"), F.col(names.road_id).alias("road_id"),
                             F.col("_crs").alias("srid"), "geom")
    srid = network_srid(segments, catalogue)
    ship_package(spark)

    def write_buffers(path: str) -> None:
        outlines = overlay.buffer_geometries(road_versions(segments)).withColumnRenamed("road_id", names.road_id)
        outlines.drop("shape").write.mode("overwrite").parquet(path)

    def write_cover(path: str) -> None:
        cover = tree_layer(layer(trees, tree_id=names.tree_id), catalogue, srid)
        write_pieces(cover_pieces(piece_areas(segments, cover)), path)

    def write_index(path: str) -> None:
        observed = layer(points, point_id=names.point_id, Gvi_Mean=names.score)
        scored = street_view.street_view_index(segments, observed, catalogue)
        index = combine_indices(attach_tree_cover(scored, tree_cover_share(pieces)))
        results = ["gsv_gvi", F.col("road_id").alias("buffer"), "buf_area", "lu_area", "lu_gvi", "comb_gvi", "gvi_source"]
        index.select("attributes.*", *results, "geom").write.mode("overwrite").parquet(path)

    stage(tables[0], write_buffers)
    pieces = stage(tables[1], write_cover)
    return stage(tables[2], write_index)


def full_green_index_job(spark: SparkSession, folder: str, restart: bool = False) -> DataFrame:
    """Full green index of the layers stored in ``folder``."""
    at = folder.rstrip("/")
    layers = (f"{at}/{name}.parquet" for name in ("road_segments", "gvi_points", "tree_cover"))
    catalogue = load_catalogue(read_table(spark, folder, "spatial_refs"))
    index = build_network(spark, *layers, catalogue, output_path(spark, "full_green_index"), restart=restart)
    return index.select(*INDEX_COLUMNS)


def full_green_index_all_roads_job(spark: SparkSession, folder: str) -> DataFrame:
    layers = load_layers(spark, folder)
    return full_green_index(layers.roads, layers.points, layers.trees, layers.catalogue,
                            keep_treeless=True).select(*INDEX_COLUMNS)
