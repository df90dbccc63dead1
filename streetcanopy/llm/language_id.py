"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. A trigram's vector binds
those of its letters, each rotated by its place, by multiplication; a document is
the sum of its trigrams' vectors, and a language the sum of its documents'. A
document is given the language whose profile has the highest cosine with it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.llm.tables import documents
from streetcanopy.session import ship_package

UNKNOWN = "und"
DIMENSIONS = 1024
_BITS = 21


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _letter_vectors(points: np.ndarray) -> np.ndarray:
    """The random vector of each code point, the same in every process."""
    return np.stack([np.random.default_rng(int(p)).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1 for p in points])


def trigrams(text: str) -> np.ndarray:
    """Trigrams of lower-case letters, with one blank for anything between words."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    points[~_letters()[points]] = 0
    points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
    return (points[:-2] << 2 * _BITS) | (points[1:-1] << _BITS) | points[2:]


def document_vectors(texts: list[str]) -> np.ndarray:
    """The vector of each text; all zeros for a text without a letter."""
    grams = [trigrams(t) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
    distinct, at = np.unique(np.concatenate([np.empty(0, np.int64), *grams]), return_inverse=True)
    parts = [distinct >> 2 * _BITS, distinct >> _BITS & (1 << _BITS) - 1, distinct & (1 << _BITS) - 1]
    points, place = np.unique(np.concatenate(parts), return_inverse=True)
    if not len(distinct):
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    letters = _letter_vectors(points)
    first, second, third = place.reshape(3, -1)
    vectors = np.roll(letters, 2, 1)[first] * np.roll(letters, 1, 1)[second] * letters[third]
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(distinct), 4096):
        some = (at >= start) & (at < start + 4096)
        size = min(4096, len(distinct) - start)
        counts = np.bincount(owner[some] * size + at[some] - start, minlength=len(texts) * size)
        out += counts.reshape(len(texts), size).astype(np.float32) @ vectors[start : start + 4096].astype(np.float32)
    return out


def _parts(batch: pa.RecordBatch, most: int = 1_000_000, rows: int = 256) -> Iterator[tuple[slice, list[str]]]:
    """Consecutive texts of a batch, bounded in number and total length."""
    start, texts, size = 0, [], 0
    for k, text in enumerate(batch.column("body")):
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= most or len(texts) == rows or k == batch.num_rows - 1:
            yield slice(start, k + 1), texts
            start, texts, size = k + 1, [], 0


def fit_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Language names and unit profiles, from all rows whose language isn't null.

    Each task sums its documents by language; Spark adds these sums up, and only
    one vector per language comes to the driver.
    """
    ship_package(docs.sparkSession)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for where, texts in _parts(batch):
                langs = np.array(batch.column("lang")[where.start : where.stop].to_pylist(), object)
                vectors = document_vectors(texts)
                for lang in set(langs):
                    total[lang] = total.get(lang, 0) + vectors[langs == lang].sum(0, dtype=np.float64)
        for lang, vector in total.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "k": range(DIMENSIONS), "v": vector})

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("body")).where("lang is not null")
    summed = rows.mapInArrow(sums, "lang string, k long, v double").groupBy("lang", "k").agg(F.sum("v").alias("v"))
    found = summed.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("k", "v")))["v"].alias("v")).orderBy("lang").collect()
    profiles = np.array([r["v"] for r in found], np.float64).reshape(len(found), DIMENSIONS)
    return [r["lang"] for r in found], _unit(profiles)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def predict_language(
    docs: DataFrame, names: list[str], profiles: np.ndarray, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, lang_pred, score`` for every row; the score is the cosine, 0 at least.

    A text that is null or has no letter gets ``und`` and 0, as does every text when
    no language was learned. Ties go to the first name in order.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    id_type = rows.schema["id"].dataType.simpleString()
    known, weights = np.array([*names, UNKNOWN], object), profiles.T.astype(np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for where, texts in _parts(batch):
                vectors = document_vectors(texts)
                some = vectors.any(1) & bool(names)
                best, score = np.full(len(texts), len(names)), np.zeros(len(texts))
                if some.any():
                    cosine = _unit(vectors[some]) @ weights
                    best[some], score[some] = cosine.argmax(1), cosine.max(1).clip(0, 1)
                ids = batch.column("id")[where.start : where.stop]
                columns = [ids, pa.array(known[best], pa.string()), pa.array(score, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score"])

    return rows.mapInArrow(predict, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str) -> Column:
    """A fixed fifth of all documents, by checksum of the identifier."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the four fifths that aren't held out."""
    docs = documents(spark, folder)
    names, profiles = fit_profiles(docs.where(~held_out("doc_id")))
    return predict_language(docs, names, profiles).withColumn("held_out", held_out("doc_id"))
