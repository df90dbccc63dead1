"""Reports built on the street-view, land-use and full indices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetcanopy.functions import measure, point_buffers
from streetcanopy.functions.text import normalised_street
from streetcanopy.operators import overlay, union
from streetcanopy.operators.joins import cell_of, points_in_point_buffers
from streetcanopy.plans import classes, land_use, street_view
from streetcanopy.plans.roads import normalised_class
from streetcanopy.plans.street_view import clean_score
from streetcanopy.session import output_path, ship_package
from streetcanopy.sources.layers import distinct_roads, load_layers, metric_points, network_srid, with_centroids


def _full(spark: SparkSession, folder: str, keep_treeless: bool = False) -> DataFrame:
    layers = load_layers(spark, folder)
    return land_use.full_green_index(layers.roads, layers.points, layers.trees, layers.catalogue,
                                     keep_treeless=keep_treeless)


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    layers = load_layers(spark, folder, trees=False)
    return street_view.street_view_index(layers.roads, layers.points, layers.catalogue)


def _weighted(value: str, weight: F.Column, cond: F.Column) -> F.Column:
    return F.try_divide(F.sum(F.when(cond, weight * F.col(value))), F.sum(F.when(cond, weight)))


def green_index_by_road_class_job(spark: SparkSession, folder: str) -> DataFrame:
    idx = _full(spark, folder).withColumn("_len", measure.line_length(F.col("geom")))
    ok = F.col("comb_gvi").isNotNull() & F.col("_len").isNotNull()
    return idx.groupBy(normalised_class().alias("road_class")).agg(
        F.count(F.lit(1)).alias("n_roads"),
        F.coalesce(F.sum("_len"), F.lit(0.0)).alias("length_m"),
        F.avg("comb_gvi").alias("mean_comb_gvi"),
        _weighted("comb_gvi", F.col("_len"), ok).alias("weighted_comb_gvi"),
        F.avg((F.col("gvi_source") == "land_use").cast("double")).alias("share_land_use"),
    )


def by_street(idx: DataFrame) -> DataFrame:
    named = idx.withColumn("street", normalised_street()).where(F.col("street").isNotNull())
    named = named.withColumn("_len", measure.line_length(F.col("geom")))
    ok = F.col("comb_gvi").isNotNull() & (F.col("_len") > 0)
    return named.groupBy("street").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.coalesce(F.sum("_len"), F.lit(0.0)).alias("length_m"),
        _weighted("comb_gvi", F.col("_len"), ok).alias("green_score"),
        F.try_divide(F.sum(F.when(ok & (F.col("gvi_source") == "gsv"), F.col("_len")).otherwise(0.0)),
                     F.sum(F.when(ok, F.col("_len")))).alias("share_gsv"),
    )


def green_index_by_street_job(spark: SparkSession, folder: str) -> DataFrame:
    return by_street(_full(spark, folder))


def greenest_streets_top_job(spark: SparkSession, folder: str, k: int = 20, min_length: float = 500.0) -> DataFrame:
    """The k greenest named streets with at least ``min_length`` metres (a top-k report)."""
    s = by_street(_full(spark, folder)).where((F.col("length_m") >= min_length) & F.col("green_score").isNotNull())
    top = s.orderBy(F.desc("green_score"), F.asc("street")).limit(k)
    w = Window.orderBy(F.desc("green_score"), F.asc("street"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "street", "length_m", "green_score")


def _placed(idx: DataFrame, cell: float = 1000.0) -> DataFrame:
    c = with_centroids(idx.where(F.col("geom").isNotNull()))
    return c.withColumns({
        "cell_x": F.floor(F.col("cx") / cell).cast("long"),
        "cell_y": F.floor(F.col("cy") / cell).cast("long"),
    })


def green_index_by_sheet_job(spark: SparkSession, folder: str) -> DataFrame:
    idx = _placed(_full(spark, folder, keep_treeless=True))
    gap = (F.col("gsv_gvi") == -1) & ~F.col("has_piece")
    return idx.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("n_roads"),
        F.sum((F.col("gvi_source") == "gsv").cast("long")).alias("n_gsv"),
        F.sum((F.col("gvi_source") == "land_use").cast("long")).alias("n_land_use"),
        F.sum(gap.cast("long")).alias("n_no_data"),
        F.avg("comb_gvi").alias("mean_comb_gvi"),
    )


def unscored_road_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    idx = _placed(_full(spark, folder, keep_treeless=True))
    gap = (F.col("gsv_gvi") == -1) & ~F.col("has_piece")
    out = idx.groupBy("cell_x", "cell_y").agg(
        F.sum(gap.cast("long")).alias("n_gap"),
        F.coalesce(F.sum(F.when(gap, F.col("length_m"))), F.lit(0.0)).alias("gap_length_m"),
        F.count(F.lit(1)).alias("_n"),
    )
    return out.where(F.col("n_gap") > 0).select("cell_x", "cell_y", "n_gap", "gap_length_m",
                                                (F.col("n_gap") / F.col("_n")).alias("share_gap"))


def street_view_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    s = _scored(spark, folder).withColumn("_len", measure.line_length(F.col("geom")))
    scored = F.col("gsv_gvi") != -1
    return s.groupBy(normalised_class().alias("road_class")).agg(
        F.count(F.lit(1)).alias("n_roads"),
        F.sum(scored.cast("long")).alias("n_scored"),
        F.coalesce(F.sum("_len"), F.lit(0.0)).alias("length_m"),
        F.coalesce(F.sum(F.when(scored, F.col("_len"))), F.lit(0.0)).alias("scored_length_m"),
        (F.sum(scored.cast("long")) / F.count(F.lit(1))).alias("share_scored"),
    )


def index_calibration_job(spark: SparkSession, folder: str) -> DataFrame:
    idx = _full(spark, folder).where((F.col("gsv_gvi") != -1) & F.col("gsv_gvi").isNotNull())
    idx = idx.select(F.col("gsv_gvi").alias("g"), F.col("lu_gvi").cast("double").alias("l"))
    agg = idx.agg(
        F.count(F.lit(1)).alias("n"), F.corr("g", "l").alias("_r"), F.covar_pop("g", "l").alias("_cov"),
        F.var_pop("l").alias("_vl"), F.var_pop("g").alias("_vg"), F.avg("g").alias("mean_gsv"),
        F.avg("l").alias("mean_lu"),
    )
    defined = (F.col("n") >= 2) & (F.col("_vl") > 0)
    slope = F.when(defined, F.col("_cov") / F.col("_vl"))
    return agg.select(
        "n",
        F.when(defined & (F.col("_vg") > 0), F.col("_r")).alias("r"),
        slope.alias("slope"),
        F.when(defined, F.col("mean_gsv") - slope * F.col("mean_lu")).alias("intercept"),
        "mean_gsv", "mean_lu",
    )


def lu_gvi_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    share = land_use.tree_cover_share_job(spark, folder)
    b = (F.floor(F.col("lu_gvi") / 10) * 10).cast("int")
    return share.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("lu_area").cast("decimal(30,2)").alias("total_lu_area"),
    ).select("bin", "n", (F.col("bin") >= 100).alias("over_100"), "total_lu_area")


def gsv_lu_disagreement_job(spark: SparkSession, folder: str, threshold: float = 30.0) -> DataFrame:
    idx = _full(spark, folder).where((F.col("gsv_gvi") != -1) & F.col("gsv_gvi").isNotNull())
    gap = F.col("gsv_gvi") - F.col("lu_gvi").cast("double")
    return idx.withColumn("gap", gap).where(F.abs(F.col("gap")) > threshold).select(
        "road_id", "gsv_gvi", "lu_gvi", "gap",
        F.when(F.col("gap") > 0, "street_greener").otherwise("canopy_greener").alias("direction"))


def _pairs(spark: SparkSession, folder: str, radius: float = 30.0) -> DataFrame:
    layers = load_layers(spark, folder, trees=False)
    srid = network_srid(layers.roads, layers.catalogue)
    pts = metric_points(layers.points, layers.catalogue, srid)
    return street_view.point_road_matches(distinct_roads(layers.roads), pts, radius=radius)


def road_point_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    v = clean_score()
    return _pairs(spark, folder).groupBy("road_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.count(v).alias("n_scored"),
        F.avg(v).alias("mean_gvi"), F.min(v).alias("min_gvi"), F.max(v).alias("max_gvi"),
        F.min("captured_at").alias("first_capture"), F.max("captured_at").alias("last_capture"),
    )


def gvi_change_by_road_job(spark: SparkSession, folder: str) -> DataFrame:
    v = clean_score()
    early = F.col("captured_at") < F.lit("2015-01-01 00:00:00").cast("timestamp_ntz")
    out = _pairs(spark, folder).groupBy("road_id").agg(
        F.avg(F.when(early, v)).alias("early_gvi"), F.avg(F.when(~early, v)).alias("late_gvi"),
        F.count(F.when(early, v)).alias("n_early"), F.count(F.when(~early, v)).alias("n_late"),
    )
    return out.where(F.col("early_gvi").isNotNull() & F.col("late_gvi").isNotNull()).select(
        "road_id", "early_gvi", "late_gvi", (F.col("late_gvi") - F.col("early_gvi")).alias("change"),
        "n_early", "n_late")


def street_view_index_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    p = _pairs(spark, folder).withColumn("_v", clean_score()).where(F.col("_v").isNotNull())
    per_year = p.groupBy("road_id", F.year("captured_at").alias("_y")).agg(
        F.sum("_v").alias("_s"), F.count(F.lit(1)).alias("_c"))
    best = per_year.groupBy("road_id").agg(
        F.max("_y").alias("latest_year"), F.max_by(F.struct("_s", "_c"), "_y").alias("_b"))
    return best.select("road_id", F.col("latest_year").cast("int").alias("latest_year"),
                       (F.col("_b")["_s"] / F.col("_b")["_c"]).alias("latest_gvi"),
                       F.col("_b")["_c"].alias("n_points"))


def radius_sensitivity_job(spark: SparkSession, folder: str, radii: tuple[int, ...] = (10, 20, 30, 50)) -> DataFrame:
    layers = load_layers(spark, folder, trees=False)
    srid = network_srid(layers.roads, layers.catalogue)
    rd = distinct_roads(layers.roads)
    pts = metric_points(layers.points, layers.catalogue, srid)
    out = None
    for r in radii:
        pairs = street_view.point_road_matches(rd, pts, radius=float(r), point_cols=("Gvi_Mean",))
        means = street_view.mean_scores(pairs)
        scored = rd.join(means, "road_id", "left").withColumn(
            "gsv", F.when(F.col("geom").isNull(), -1.0).otherwise(F.coalesce(F.col("_mean"), F.lit(-1.0))))
        stats = scored.agg(
            F.count(F.lit(1)).alias("n_roads"), F.sum((F.col("gsv") != -1).cast("long")).alias("n_scored"),
            F.avg(F.when(F.col("gsv") != -1, F.col("gsv"))).alias("mean_gvi"))
        n_pairs = pairs.agg(F.count(F.lit(1)).alias("n_pairs"))
        part = stats.join(n_pairs, how="inner").withColumn("radius_m", F.lit(r).cast("int"))
        out = part if out is None else out.unionByName(part)
    return out.select("radius_m", "n_roads", "n_scored", "mean_gvi", "n_pairs")


def cover_by_height_class_job(spark: SparkSession, folder: str) -> DataFrame:
    layers = load_layers(spark, folder, points=False)
    srid = network_srid(layers.roads, layers.catalogue)
    trees = land_use.tree_layer(layers.trees, layers.catalogue, srid, extra=("cover_class",))
    pieces = land_use.piece_areas(layers.roads, trees, extra=("cover_class",))
    per = pieces.groupBy("road_id", "cover_class").agg(
        F.count_distinct("tree_id").alias("n_trees"),
        F.sum(F.col("overlap_area") * F.col("n_rows")).alias("area"))
    versions = overlay.buffer_measures(land_use.road_versions(layers.roads), topology=False)
    denom = versions.groupBy("road_id").agg(F.sum(F.col("buf_area") * F.col("n_rows")).alias("_buf"))
    return per.join(denom, "road_id", "left").select(
        "road_id", "cover_class", "n_trees", "area", (F.col("area") / F.col("_buf") * 100).alias("pct"))


def tree_cover_share_by_survey_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each road's tree cover by survey year, every year of the layer shown for every road that meets a tree."""
    layers = load_layers(spark, folder, points=False)
    srid = network_srid(layers.roads, layers.catalogue)
    years = sorted(r[0] for r in layers.trees.select("survey_year").distinct().collect())
    trees = land_use.tree_layer(layers.trees, layers.catalogue, srid, extra=("survey_year",))
    found = land_use.piece_areas(layers.roads, trees, extra=("survey_year",))
    pieces = land_use.cover_pieces(found, extra=("survey_year",))
    per_year = pieces.groupBy("buffer", "buf_area", "survey_year").agg(
        F.count_distinct("trees").alias("n_trees"), F.sum("area_piece").alias("area"), F.sum("pct_in").alias("pct"))
    roads = per_year.groupBy("buffer", "buf_area").agg(F.map_from_entries(F.collect_list(
        F.struct("survey_year", F.struct("n_trees", "area", "pct")))).alias("by_year"))
    shown = roads.withColumn("survey_year", F.explode(F.array(*[F.lit(y) for y in years]).cast("array<int>")))
    share = F.try_element_at("by_year", F.col("survey_year"))
    return shown.select(
        "buffer", "buf_area", "survey_year",
        F.coalesce(share["n_trees"], F.lit(0)).cast("long").alias("n_trees"),
        F.coalesce(share["area"], F.lit(0)).cast("decimal(20,2)").alias("lu_area"),
        F.coalesce(share["pct"], F.lit(0)).cast("decimal(20,1)").alias("lu_gvi"))


def tree_road_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    layers = load_layers(spark, folder, points=False)
    srid = network_srid(layers.roads, layers.catalogue)
    trees = land_use.tree_layer(layers.trees, layers.catalogue, srid, extra=("map_sheet",))
    pieces = land_use.piece_areas(layers.roads, trees, extra=("map_sheet",))
    return pieces.groupBy("tree_id").agg(
        F.first("map_sheet").alias("map_sheet"), F.count_distinct("road_id").alias("n_roads"),
        F.sum(F.col("overlap_area") * F.col("n_rows")).alias("shared_area"), F.first("rep_area").alias("tree_area"))


def canopy_union_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each road row's buffer under the union of trees (overlaps once)."""
    layers = load_layers(spark, folder, points=False)
    srid = network_srid(layers.roads, layers.catalogue)
    versions = land_use.road_versions(layers.roads).withColumn("_rbox", overlay.road_boxes(F.col("geom")))
    versions = versions.withColumns({
        "base": F.xxhash64("road_id", "shape"),
        "block_x": cell_of(F.col("_rbox")["min_x"], union.BLOCK * union.TILE),
        "block_y": cell_of(F.col("_rbox")["min_y"], union.BLOCK * union.TILE),
    })
    left = overlay.road_regions(versions)
    trees = land_use.tree_layer(layers.trees, layers.catalogue, srid).withColumn("_tbox", measure.bounds(F.col("geom")))
    right = overlay.tree_regions(trees).select(F.col("tree_id").alias("shape_id"), "tedges", F.col("_tbox").alias("_rb"))
    sides = left.select("base", "block_x", "block_y", "bedges", "csegs", F.col("_rbox").alias("_lb"))
    pairs = overlay.box_pairs(sides, F.col("_lb"), right, F.col("_rb")).drop("_lb", "_rb")
    met = overlay.pair_overlaps(pairs.withColumn("_te", F.col("tedges"))).where(F.col("meets")).withColumnRenamed("_te", "tedges")
    base = left.where(F.col("buf_area").isNotNull()).select("road_id", "n_rows", "buf_area", "base", "block_x", "block_y", "bedges")
    out = union.union_area_with(base, met, "base", ["block_x", "block_y"])
    out = out.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("n_rows"))))
    return out.select("road_id", "buf_area", F.col("union_area").alias("canopy_area"),
                      (F.col("union_area") / F.col("buf_area") * 100).alias("canopy_pct"), F.col("n_shapes").alias("n_trees"))


def quantile_breaks(scored: DataFrame, k: int = 9, exact: bool = True, accuracy: int = 10000) -> list[float]:
    """Breaks at 1/k … k/k of the scored values (not -1, not null), duplicates removed.

    Exact breaks come from a distributed sort (see
    :func:`streetcanopy.plans.classes.exact_quantile_breaks`); approximate
    ones from ``percentile_approx``.  Only the k numbers reach the driver.
    """
    if exact:
        return classes.exact_quantile_breaks(scored, k)
    vals = scored.where((F.col("gsv_gvi") != -1) & F.col("gsv_gvi").isNotNull())
    ps = [i / k for i in range(1, k + 1)]
    row = vals.agg(F.percentile_approx(F.col("gsv_gvi"), ps, accuracy).alias("b")).collect()[0]
    breaks = row["b"] or []
    return sorted(set(float(b) for b in breaks if b is not None))


def classify(scored: DataFrame, breaks: list[float]) -> DataFrame:
    """gvi_class = number of breaks strictly below gsv_gvi; unscored rows get null."""
    arr = F.array(*[F.lit(b) for b in breaks]) if breaks else F.array().cast("array<double>")
    unscored = (F.col("gsv_gvi") == -1) | F.col("gsv_gvi").isNull()
    cls = F.when(unscored, F.lit(None)).otherwise(F.size(F.filter(arr, lambda b: b < F.col("gsv_gvi"))))
    return scored.withColumn("gvi_class", cls.cast("int"))


def quantile_classes_job(spark: SparkSession, folder: str, exact: bool = True) -> DataFrame:
    name = "quantile_classes" if exact else "quantile_classes_approx"
    # stored first, so that breaks and classes see the same scores
    stored = output_path(spark, name, "scored")
    _scored(spark, folder).select("road_id", "gsv_gvi").write.mode("overwrite").parquet(stored)
    scored = spark.read.parquet(stored)
    breaks = quantile_breaks(scored, exact=exact)
    side = spark.createDataFrame([(i, b) for i, b in enumerate(breaks)], "gvi_class int, upper_break double")
    side.write.mode("overwrite").parquet(output_path(spark, name, "breaks"))
    return classify(scored, breaks).select("road_id", "gsv_gvi", "gvi_class")


def quantile_classes_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return quantile_classes_job(spark, folder, exact=False)


def road_class_centroid_distance_job(spark: SparkSession, folder: str, radius: float = street_view.RADIUS) -> DataFrame:
    """How far each observation lies from the centroids it scores, and from the segments' farthest vertices.

    One row per point and distinct road record; repeated points and roads count once.
    """
    layers = load_layers(spark, folder, trees=False)
    points = metric_points(layers.points.select("point_id", "srid", "geom"), layers.catalogue, layers.road_srid)
    points = points.select("point_id", "px", "py").dropDuplicates(["point_id"])
    roads = with_centroids(distinct_roads(layers.roads)).withColumn("vertices", measure.all_vertices(F.col("geom")))
    roads = roads.select("road_id", normalised_class().alias("road_class"), "length_m", "cx", "cy", "vertices")
    pairs = points_in_point_buffers(points, roads, radius, street_view.POINT_QUAD_SEGS)
    reach = F.transform("vertices", lambda v: F.hypot(v["x"] - F.col("px"), v["y"] - F.col("py")))
    return pairs.select("point_id", "road_id", "road_class", F.hypot(F.col("cx") - F.col("px"), F.col("cy") - F.col("py")).alias("distance_m"),
                        "length_m", F.array_max(reach).alias("farthest_m"))


def table_roundtrip_job(spark: SparkSession, folder: str, table: str = "streetcanopy_cover_pieces") -> DataFrame:
    """Store the cover pieces as a named table twice (replace mode) and read it back."""
    pieces = land_use.cover_pieces_job(spark, folder)
    location = output_path(spark, "table_roundtrip", table)
    for _ in range(2):
        pieces.write.mode("overwrite").option("path", location).saveAsTable(table)
    return spark.read.table(table)


def dissolve_point_buffers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per road_id: the union of the matched points' 30 m buffers — area and separate pieces."""
    layers = load_layers(spark, folder, trees=False)
    points = metric_points(layers.points, layers.catalogue, network_srid(layers.roads, layers.catalogue))
    pairs = street_view.point_road_matches(distinct_roads(layers.roads), points, point_cols=("px", "py"))
    places = pairs.groupBy("road_id").agg(F.collect_list("px").alias("px"), F.collect_list("py").alias("py"))
    ship_package(spark)

    def dissolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            px, py = batch.column("px"), batch.column("py")
            count = np.diff(px.offsets.to_numpy())
            xy = np.column_stack([px.flatten().to_numpy(), py.flatten().to_numpy()])
            areas, parts = point_buffers.unions(np.repeat(np.arange(len(count)), count), xy, len(count), street_view.RADIUS, street_view.POINT_QUAD_SEGS)
            columns = [batch.column("road_id"), pa.array(count, pa.int64()), pa.array(areas), pa.array(parts, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["road_id", "n_points", "union_area", "n_parts"])

    return places.mapInArrow(dissolve, "road_id long, n_points long, union_area double, n_parts int")
