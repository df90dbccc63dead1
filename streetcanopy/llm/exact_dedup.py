"""Exact duplicate documents, found by merging digest runs up a tree.

Every document is reduced to a digest and dealt to one of ``fan_in ** levels``
runs. Each round merges ``fan_in`` neighbouring runs and keeps, per digest, one
surviving identifier and a count; after the last round one run is left. The
survivors then travel down the same tree to the documents. A digest shared by a
third of all documents is therefore never gathered in one task: every merge sees
at most ``fan_in`` rows of it, or one run's share of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.llm.tables import documents, stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEY = ["digest", "check"]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Texts of ASCII alone take the faster built-in function."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER)
    )


def merged_runs(leaves: DataFrame, keep: str, fan_in: int = 64, levels: int = 2) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` to stored rows of ``id, digest, check``.

    The second hash ``check`` guards every merge against colliding digests.
    """
    survivor = {"largest": F.max, "smallest": F.min}[keep]
    leaves = leaves.withColumn("run", F.pmod(F.xxhash64("id"), F.lit(fan_in**levels)))
    rounds = [leaves.groupBy(*_KEY, "run").agg(survivor("id").alias("keep_id"), F.count("*").alias("group_size"))]
    for _ in range(levels):
        rounds.append(
            rounds[-1]
            .groupBy(*_KEY, F.floor(F.col("run") / fan_in).alias("run"))
            .agg(survivor("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
    found = rounds.pop()
    while rounds:
        below = rounds.pop().select(*_KEY, "run", F.floor(F.col("run") / fan_in).alias("parent"))
        found = below.join(found.withColumnRenamed("run", "parent"), [*_KEY, "parent"]).drop("parent")
    return leaves.join(found, [*_KEY, "run"]).drop("run")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; a null text counts as
    empty. Of each group the document with the largest (or smallest) identifier
    stays. Rows that repeat both identifier and text stay or go together. A null
    identifier stays only when its whole group has none. An empty table gives an
    empty result; other columns are ignored.
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    norm = docs.select(F.col(id_col).alias("id"), text.alias("norm"))
    digests = norm.select("id", F.unhex(F.sha2("norm", 256)).alias("digest"), F.xxhash64("norm").alias("check"))
    return merged_runs(stored(digests, "digests"), keep).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """One document of each group of equal texts, with all its columns.

    Documents are told apart by identifier and text together, as identifiers may be
    null or repeated. Of rows that repeat both, one stays. A null text counts as empty,
    and an empty table gives an empty result. Whole documents are shuffled once at most.
    """
    def key(text_sha256: Column) -> Column:
        return F.concat_ws(":", F.coalesce(F.col(id_col).cast("string"), F.lit("none")), text_sha256)

    groups = copy_groups(docs, id_col, text_col, keep).groupBy(key(F.col("text_sha256")).alias("key"))
    marks = stored(groups.agg(F.max("kept").alias("stays"), F.count("*").alias("n")).where("not stays or n > 1").drop("n"), "copies")
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(key(F.sha2(text, 256)).alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.join(marks.where("not stays"), "key", "left_anti")
    if not marks.where("stays").isEmpty():
        rows = rows.dropDuplicates(["key"])
    return rows.select("row.*")


def copy_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents, the newest copy staying."""
    return copy_groups(documents(spark, folder))
