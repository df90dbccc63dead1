"""The tree layer over time, from dated deliveries of whole map sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetcanopy.session import output_path

#: The history as one statement: runs start where the sheet's previous delivery lacks the tree.
TREE_LAYER_HISTORY_SQL = """
WITH deliveries AS (
    SELECT map_sheet, delivered_at, row_number() OVER (PARTITION BY map_sheet ORDER BY delivered_at) AS k
    FROM (SELECT DISTINCT map_sheet, delivered_at FROM tree_deliveries)
), listed AS (
    SELECT DISTINCT map_sheet, tree_id, delivered_at, k
    FROM tree_deliveries JOIN deliveries USING (map_sheet, delivered_at)
    WHERE tree_id IS NOT NULL
), firsts AS (
    SELECT a.* FROM listed a LEFT JOIN listed b ON a.map_sheet = b.map_sheet AND a.tree_id = b.tree_id AND b.k = a.k - 1
    WHERE b.k IS NULL
), lasts AS (
    SELECT a.* FROM listed a LEFT JOIN listed b ON a.map_sheet = b.map_sheet AND a.tree_id = b.tree_id AND b.k = a.k + 1
    WHERE b.k IS NULL
), runs AS (
    SELECT f.map_sheet, f.tree_id, f.delivered_at AS valid_from, f.k AS first_k, min(l.k) AS last_k
    FROM firsts f JOIN lasts l ON f.map_sheet = l.map_sheet AND f.tree_id = l.tree_id AND l.k >= f.k
    GROUP BY ALL
)
SELECT r.map_sheet, r.tree_id, r.valid_from, d.delivered_at AS valid_to, last_k - first_k + 1 AS n_deliveries,
       r.tree_id IN (SELECT tree_id FROM tree_cover) AS has_polygon
FROM runs r LEFT JOIN deliveries d ON d.map_sheet = r.map_sheet AND d.k = r.last_k + 1
"""


def layer_history(deliveries: DataFrame, trees: DataFrame) -> DataFrame:
    """``map_sheet, tree_id, valid_from, valid_to, n_deliveries, has_polygon``.

    A delivery replaces all that its sheet held, and one without trees empties it. Each
    row is an unbroken run of deliveries that list the tree; ``valid_to`` is the sheet's
    next delivery after it. The layer at a time T is the rows with ``valid_from <= T``
    and ``valid_to`` null or later. Entries listed twice count once.
    """
    by_sheet = Window.partitionBy("map_sheet").orderBy("delivered_at")
    dates = deliveries.select("map_sheet", "delivered_at").distinct()
    dates = dates.withColumns({"k": F.row_number().over(by_sheet), "next_at": F.lead("delivered_at").over(by_sheet)})
    listed = deliveries.where("tree_id IS NOT NULL").select("map_sheet", "tree_id", "delivered_at").distinct()
    place = F.row_number().over(Window.partitionBy("map_sheet", "tree_id").orderBy("k"))
    runs = listed.join(dates, ["map_sheet", "delivered_at"]).withColumn("run", F.col("k") - place)
    history = runs.groupBy("map_sheet", "tree_id", "run").agg(
        F.min("delivered_at").alias("valid_from"), F.max_by("next_at", "k").alias("valid_to"), F.count("*").alias("n_deliveries")
    )
    known = trees.select("tree_id").distinct().withColumn("known", F.lit(True))
    joined = history.join(known, "tree_id", "left")
    return joined.select("map_sheet", "tree_id", "valid_from", "valid_to", "n_deliveries", F.col("known").isNotNull().alias("has_polygon"))


def layer_at(history: DataFrame, time: F.Column) -> DataFrame:
    """The sheets and trees that the layer held at a time."""
    return history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


def tree_layer_history_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the history of the tree layer as a table and return it."""
    deliveries, trees = (spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet") for t in ("tree_deliveries", "tree_cover"))
    target = out or output_path(spark, "tree_layer_history")
    layer_history(deliveries, trees).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
