"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetcanopy.session import run_scratch


def _stored(links: DataFrame) -> DataFrame:
    path = run_scratch(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def component_ids(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Every node points to the smallest node known to it. In each round both ends of a
    link are pointed to the smaller of their two targets, then everything follows the
    pointers of its target, so the distance covered doubles. Rounds are stored, and end
    when no link joins two targets.
    """
    nodes = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    roots = nodes.withColumn("component", F.col("id"))
    open_links = _stored(links.where("a <> b").distinct())
    while not open_links.isEmpty():
        both = open_links.union(open_links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("component")).agg(F.min("b").alias("least"))
        hop = _stored(least.withColumn("to", F.least("component", "least")).select("component", "to"))
        while True:
            onward = hop.select(F.col("component").alias("to"), F.col("to").alias("next")).where("next < to")
            if hop.join(onward, "to", "left_semi").isEmpty():
                break
            hop = _stored(hop.join(onward, "to", "left").select("component", F.coalesce("next", "to").alias("to")))
        roots = _stored(roots.join(hop, "component", "left").select("id", F.coalesce("to", "component").alias("component")))
        for end in ("a", "b"):
            open_links = open_links.join(hop.select(F.col("component").alias(end), "to"), end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
        open_links = _stored(open_links.select("a", "b").where("a <> b").distinct())
    return roots
