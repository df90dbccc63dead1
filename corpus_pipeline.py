"""Prepare a text corpus for training: filter, deduplicate, mix and encode.

Each stage takes the documents that the one before kept and returns those it keeps,
with the columns of the input; the last adds the token ids and a digest of the bytes
that they decode to. Before it starts, a stage removes the tables that earlier ones
stored on their way, so results of earlier stages must be written by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.llm import byte_bpe, exact_dedup, near_dedup, quality_rules, source_mix
from streetcanopy.llm.tables import documents, stage_tables, stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    with stage_tables(docs):
        return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    with stage_tables(docs):
        return exact_dedup.drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    with stage_tables(docs):
        return near_dedup.drop_near_copies(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that sources reach their weights; some are left out, some repeated."""
    with stage_tables(docs):
        return source_mix.mix(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text, and the SHA-256 of the bytes they decode to."""
    with stage_tables(docs):
        ranks = byte_bpe.read_ranks(byte_bpe.rank_file())
        encoded = byte_bpe.encode(docs, ranks)
        return encoded.withColumn("decoded_sha256", F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256))


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("source mix", mixed_documents),
    ("byte-level BPE", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written and read again."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
