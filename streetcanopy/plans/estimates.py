"""Street-view estimates for roads the imagery does not score.

Two ways to give every segment a value:

* **Neighbour gap fill**: roads are linked to the other roads whose
  centroids lie within a radius (a grid-cell self-join, no cross join).
  Scored roads keep their own score.  In each round, every road still
  without a value takes the mean of the values its neighbours held at the
  end of the previous round, and keeps it from then on; the rounds stop
  when a round fills no road, so the values spread outward like a wavefront
  and the loop always ends.  Each round is one shuffle join plus a grouped
  aggregate; the values are checkpointed to the session's checkpoint folder
  after every round so the lineage stays one round long.
* **Imputation model**: a Spark ML ridge regression learns the street-view score
  from the road's tree-cover share, length, class and one-way flag on
  scored roads (a hash of the road ID holds out a fifth of them to measure
  accuracy) and predicts a score for unscored ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.functions import measure
from streetcanopy.operators.joins import cell_of, cell_range
from streetcanopy.plans import land_use, street_view
from streetcanopy.plans.roads import normalised_class
from streetcanopy.session import ensure_checkpoint_dir, output_path
from streetcanopy.sources.layers import load_layers, with_centroids

NEIGHBOUR_RADIUS = 200.0


# ---------------------------------------------------------------------------
# Neighbour gap fill
# ---------------------------------------------------------------------------

def road_scores_by_id(scored: DataFrame, road_id: str = "road_id") -> DataFrame:
    """One row per road ID: its pooled score (null when unscored) and its centroid.

    Rows sharing an ID carry the same pooled score; the first version's
    centroid stands for the ID.
    """
    cents = with_centroids(scored.select(road_id, "geom", "gsv_gvi"))
    score = F.when(F.col("gsv_gvi") != -1, F.col("gsv_gvi"))
    return cents.where(F.col("cx").isNotNull()).groupBy(road_id).agg(
        F.max(score).alias("score"), F.min_by(F.struct("cx", "cy"), F.struct("cx", "cy")).alias("c")
    ).select(road_id, "score", F.col("c")["cx"].alias("cx"), F.col("c")["cy"].alias("cy"))


def neighbour_links(roads: DataFrame, radius: float = NEIGHBOUR_RADIUS, road_id: str = "road_id") -> DataFrame:
    """(road_id, nb_id) for every ordered pair of different roads with centroids within ``radius``.

    Each road sits in one grid cell; its candidate partners are copied to
    the (at most four) cells within ``radius``; an exact distance test
    follows.
    """
    size = 2.0 * radius
    here = roads.select(F.col(road_id), "cx", "cy").withColumns(
        {"_gx": cell_of(F.col("cx"), size), "_gy": cell_of(F.col("cy"), size)})
    there = roads.select(F.col(road_id).alias("nb_id"), F.col("cx").alias("nx"), F.col("cy").alias("ny")) \
        .withColumn("_gx", F.explode(cell_range(F.col("nx") - radius, F.col("nx") + radius, size))) \
        .withColumn("_gy", F.explode(cell_range(F.col("ny") - radius, F.col("ny") + radius, size)))
    near = F.hypot(F.col("nx") - F.col("cx"), F.col("ny") - F.col("cy")) <= radius
    return here.join(there, ["_gx", "_gy"]).where(near & (F.col(road_id) != F.col("nb_id"))).select(road_id, "nb_id")


def gap_fill(roads: DataFrame, links: DataFrame, road_id: str = "road_id", max_rounds: int | None = None) -> DataFrame:
    """Fill roads without a score from their neighbours, round by round, until a round fills nothing.

    Returns road_id, score (observed), filled_gvi and fill_round (0 for a
    scored road, k for a road filled in round k, null if no scored road is
    reachable through neighbour links).
    """
    spark = roads.sparkSession
    ensure_checkpoint_dir(spark)
    state = roads.select(road_id, "score", F.col("score").alias("filled_gvi"),
                         F.when(F.col("score").isNotNull(), F.lit(0)).alias("fill_round")).checkpoint()
    links = links.checkpoint()
    k = 0
    while max_rounds is None or k < max_rounds:
        k += 1
        valued = state.where(F.col("filled_gvi").isNotNull()).select(
            F.col(road_id).alias("nb_id"), F.col("filled_gvi").alias("nb_value"))
        offers = links.join(valued, "nb_id").groupBy(road_id).agg(F.avg("nb_value").alias("offer"))
        nxt = state.join(offers, road_id, "left").select(
            road_id, "score",
            F.coalesce(F.col("filled_gvi"), F.col("offer")).alias("filled_gvi"),
            F.when(F.col("fill_round").isNotNull(), F.col("fill_round"))
            .when(F.col("offer").isNotNull(), F.lit(k)).alias("fill_round"),
        ).checkpoint()
        newly = nxt.where(F.col("fill_round") == k).limit(1).count()
        state = nxt
        if newly == 0:
            break
    return state


def neighbour_gap_fill_job(spark: SparkSession, folder: str, radius: float = NEIGHBOUR_RADIUS) -> DataFrame:
    """Every road ID with its observed score and a neighbour-filled estimate."""
    layers = load_layers(spark, folder, trees=False)
    scored = street_view.street_view_index(layers.roads, layers.points, layers.catalogue)
    target = output_path(spark, "neighbour_gap_fill", "scored")
    scored.write.mode("overwrite").parquet(target)
    by_id = road_scores_by_id(spark.read.parquet(target))
    return gap_fill(by_id, neighbour_links(by_id, radius)).select(
        "road_id", F.col("score").alias("gsv_gvi"), "filled_gvi", "fill_round")


# ---------------------------------------------------------------------------
# Imputation model
# ---------------------------------------------------------------------------

FEATURES = ("lu_gvi", "length_m", "oneway", "road_class")


def model_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct road row: label (street-view score or null) and features."""
    layers = load_layers(spark, folder)
    idx = land_use.full_green_index(layers.roads, layers.points, layers.trees, layers.catalogue, keep_treeless=True)
    return idx.select(
        "road_id", "gsv_gvi",
        F.when(F.col("gsv_gvi") != -1, F.col("gsv_gvi")).alias("label"),
        F.coalesce(F.col("lu_gvi").cast("double"), F.lit(0.0)).alias("lu_gvi"),
        F.coalesce(measure.line_length(F.col("geom")), F.lit(0.0)).alias("length_m"),
        F.col("oneway").cast("double").alias("oneway"),
        F.coalesce(normalised_class(), F.lit("unknown")).alias("road_class"),
        (F.abs(F.xxhash64("road_id")) % 5 == 0).alias("held_out"),
    )


def fit_imputation(table: DataFrame, reg: float = 1.0):
    """Fit a ridge regression on scored rows outside the held-out fifth.

    Linear regression trains with distributed gradient statistics (one
    small aggregate per iteration), so it scales with the number of roads.
    """
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="road_class", outputCol="class_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["class_ix"], outputCols=["class_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["lu_gvi", "length_m", "oneway", "class_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0),
    ])
    train = table.where(F.col("label").isNotNull() & ~F.col("held_out"))
    return pipeline.fit(train)


def imputation(table: DataFrame, model) -> DataFrame:
    """Predictions for every row, clipped to the 0-100 range of the index."""
    pred = model.transform(table)
    return pred.select(
        "road_id", "gsv_gvi", "held_out",
        F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(100.0)).alias("predicted_gvi"),
        F.when(F.col("label").isNotNull(), F.col("label")).otherwise(
            F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(100.0))).alias("imputed_gvi"),
        F.col("label").isNotNull().alias("is_scored"),
    )


def held_out_errors(pred: DataFrame) -> DataFrame:
    """RMSE of the model and of predicting the training mean, on held-out scored rows."""
    scored = pred.where(F.col("is_scored"))
    mean_train = scored.where(~F.col("held_out")).agg(F.avg("gsv_gvi")).collect()[0][0]
    test = scored.where(F.col("held_out"))
    return test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("predicted_gvi") - F.col("gsv_gvi"), 2))).alias("rmse_model"),
        F.sqrt(F.avg(F.pow(F.lit(mean_train) - F.col("gsv_gvi"), 2))).alias("rmse_mean"),
    )


def gsv_imputation_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted street-view score per road row; held-out accuracy goes to a side table."""
    target = output_path(spark, "gsv_imputation_model", "features")
    model_table(spark, folder).write.mode("overwrite").parquet(target)
    table = spark.read.parquet(target)
    model = fit_imputation(table)
    pred = imputation(table, model)
    held_out_errors(pred).write.mode("overwrite").parquet(output_path(spark, "gsv_imputation_model", "accuracy"))
    return pred
