"""Mix sources towards target weights by systematic sampling.

Inside a source every document is due the same expected number of copies. The
running sum of these numbers, shifted by one random offset per source, crosses
whole numbers; a document is emitted once per crossing. Documents are ordered by
size class first, so each size gets its share and the words taken stay close to
the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetcanopy.llm.tables import documents, stored, words

_BIN = ["source", "size_class", "slot"]


def default_weight(rank: Column) -> Column:
    """Weights 1, 2, 3, repeating over the sources in code-point order."""
    return (rank - 1) % 3 + 1


def source_targets(sizes: DataFrame, most: float = 3.0, weight=default_weight) -> DataFrame:
    """``source, source_size, target`` for a table of ``source, size``.

    The sources share all words by weight. A target stops at ``most`` times its
    source's size, and the excess is shared again among the others. Sorted by the
    share at which they fill up, the sources that stop come first, so running sums
    give the final share directly. The windows run over one row per source.
    """
    by_name, by_fill = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("fill", F.asc_nulls_last("source"))
    before, everything = by_fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight(F.row_number().over(by_name)))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("fill", F.col("limit") / F.col("weight"))
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    share = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    stops = F.col("fill") <= F.col("share")
    return (
        sources.withColumn("share", share)
        .withColumn("open_share", F.min(F.when(~stops, F.struct("fill", "share"))).over(everything)["share"])
        .select(
            "source",
            "source_size",
            F.when(stops, F.col("limit")).otherwise(F.col("open_share") * F.col("weight")).alias("target"),
        )
    )


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    most: float = 3.0,
    seed: int = 17,
    slots: int = 1024,
    weight=default_weight,
) -> DataFrame:
    """One row per document: ``id, size, source_size, target, copies, taken``.

    Size is the number of words; a null text has none. A null source is a source
    of its own, last in order. ``slots`` splits each size class of a source, so
    that a source with a third of all rows is numbered by many tasks. The same
    input and seed give the same copies. A source without words takes nothing.
    """
    sizes = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.size(words(F.col(text_col))).cast("long").alias("size"),
        )
        .withColumn("size_class", F.floor(F.log(F.col("size") + 1) * 8).cast("int"))
        .withColumn("slot", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(slots)).cast("int")),
        "document-sizes",
    )
    earlier = Window.partitionBy("source").orderBy("size_class", "slot").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(sizes, most, weight).withColumnRenamed("source", "of")
    bins = sizes.groupBy(*_BIN).agg(F.count("*").alias("n"))
    bins = bins.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    bins = bins.join(targets, bins["source"].eqNullSafe(targets["of"])).drop("of")
    bins = bins.select(*[F.col(c).alias(f"bin_{c}") if c in _BIN else F.col(c) for c in bins.columns])
    placed = sizes.withColumn("place", F.row_number().over(Window.partitionBy(*_BIN).orderBy("size", "id")))
    match = [placed[c].eqNullSafe(bins[f"bin_{c}"]) for c in _BIN]
    # A multiple of 2**-20 adds to whole numbers without rounding.
    start = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) + 0.5) / (1 << 20)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    end = F.col("offset") + F.col("place")
    crossed = F.floor(F.col("start") + end * F.col("rate")) - F.floor(F.col("start") + (end - 1) * F.col("rate"))
    return (
        placed.join(bins, match)
        .withColumns({"start": start, "rate": rate})
        .withColumn("copies", F.least(F.greatest(crossed, F.floor("rate")), F.ceil("rate")))
        .select(
            F.col("id").alias(id_col),
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: each document as often as the plan takes it, with all its columns.

    Rows that repeat an identifier are one document and follow its first plan. A null
    source is a source of its own, and documents without words follow their source's rate.
    """
    plan = plan_mix(docs, id_col, text_col, source_col).groupBy(F.col(id_col).alias("of")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    taken = rows.join(plan.where("copies > 0"), F.col("id").eqNullSafe(F.col("of")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return plan_mix(documents(spark, folder))
