"""Reading the documents table and keeping intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.session import run_scratch

WORD_BREAKS = r"[ \t-\r]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


_RECORDED: list[str] = []
_recording = False


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared output folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs one task and not the whole lineage.
    """
    path = run_scratch(df.sparkSession, name)
    if _recording:
        _RECORDED.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stage_tables(docs: DataFrame) -> Iterator[None]:
    """Record what ``stored`` writes for one stage of a pipeline, and remove what earlier stages left.

    Tables that ``docs`` reads are kept. Results that rest on the others must have been
    written before. Spark's shuffle files go once the driver has collected what refers
    to them, so that is asked for too.
    """
    global _recording
    spark = docs.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    read = {f.rsplit("/", 1)[0].split(":", 1)[-1].lstrip("/") for f in docs.inputFiles()}
    for path in _RECORDED[:]:
        if not any(r.startswith(path.split(":", 1)[-1].lstrip("/")) for r in read):
            at = jvm.org.apache.hadoop.fs.Path(path)
            at.getFileSystem(conf).delete(at, True)
            _RECORDED.remove(path)
    jvm.System.gc()
    _recording = True
    try:
        yield
    finally:
        _recording = False


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), "")
