"""Remove passages that documents share with earlier ones, by MinHash over paragraphs.

Shared passages are often pasted into the middle of a line, so line ends don't mark
them. Paragraphs are cut by content instead: one starts wherever a five-word shingle
has the least hash among 25 in a row, and has 26 words. Every passage of 50 words
thus holds a whole paragraph, cut alike in every document.

A band of a paragraph is its first shingle together with a MinHash value of the rest.
``tune_bands`` picks as many bands as find a paragraph in which one word was changed.
Paragraphs that collide are compared word by word, and of each connected class the
first in order of documents stays. The others are then followed outwards, along the
words around the paragraph and around the one that stays, to the ends of the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetcanopy.llm.blocks import BLOCK_SQL, SHARED_SQL, shared_records, sifted
from streetcanopy.llm.components import components
from streetcanopy.llm.exact_dedup import merged_runs
from streetcanopy.llm.hashing import SHINGLE, mixed, shingle_hashes, sliding_min, text_slices, word_hashes
from streetcanopy.llm.near_dedup import centred_links
from streetcanopy.llm.tables import documents, stored
from streetcanopy.session import ship_package

WORDS, PASSAGE = 26, 50
_SHINGLES = WORDS - SHINGLE + 1
#: Two similar paragraphs may differ in their last five words, where the passage ends.
_SURE = WORDS - 5
_REACH = PASSAGE - _SURE
#: Similarity of the shingles of two paragraphs that differ in one word.
_ONE_CHANGE = (_SHINGLES - SHINGLE) / (_SHINGLES + SHINGLE)


def tune_bands(similarity: float, recall: float = 0.99, most: int = 64) -> tuple[int, int]:
    """Bands and rows with the fewest hashes that find pairs of this similarity this often."""
    fits = []
    for rows in range(1, 9):
        bands = next((b for b in range(1, most + 1) if 1 - (1 - similarity**rows) ** b >= recall), None)
        if bands:
            fits.append((bands * rows, bands, rows))
    return min(fits)[1:]


def paragraph_starts(shingles: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """First shingle of every paragraph of the texts that own the shingles."""
    stretch = PASSAGE - WORDS + 1
    if len(shingles) < stretch:
        return np.empty(0, np.int64)
    low = np.uint64((1 << 32) - 1)
    ranked = (shingles & ~low) | np.arange(len(shingles), dtype=np.uint64)
    least = (sliding_min(ranked, stretch) & low).astype(np.int64)
    first = np.unique(least[owner[: len(least)] == owner[stretch - 1 :]])
    first = first[first + _SHINGLES <= len(shingles)]
    return first[owner[first] == owner[first + _SHINGLES - 1]]


def band_hashes(shingles: np.ndarray, first: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per paragraph and band."""
    own = shingles[first[:, None] + np.arange(_SHINGLES)]
    factors = mixed(np.arange(bands * rows, dtype=np.uint64), 20) | np.uint64(1)
    found = np.zeros((len(first), bands), np.uint64)
    for k, factor in enumerate(factors):
        found[:, k // rows] = mixed(found[:, k // rows] + (own * factor).min(axis=1), k)
    return mixed(found + own[:, :1], 5)


def _sketch(bands: int, rows: int, buckets: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches, 4_000_000):
            shingles, owner = shingle_hashes(*word_hashes(texts))
            first = paragraph_starts(shingles, owner)
            n = len(first) * bands
            records = {
                "doc": np.repeat(ids.to_numpy()[owner[first]], bands),
                "start": np.repeat(first - np.searchsorted(owner, owner[first]), bands),
                "size": np.ones(n, np.int64),
                "point": np.zeros(n, np.int64),
                "hash": band_hashes(shingles, first, bands, rows).reshape(-1),
            }
            yield from sifted(records, buckets)

    return sketch


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.reshape(-1)))


def _words_around(words: np.ndarray, of: np.ndarray, at: np.ndarray) -> pa.Array:
    """Two bytes for each word before and after the sure part of the paragraphs that start ``at``, outwards; 0 beyond the text."""
    place = at[:, None] + np.concatenate([np.arange(-1, -_REACH - 1, -1), np.arange(_SURE, _SURE + _REACH)])
    inside = (place >= 0) & (place < len(words))
    place = np.where(inside, place, 0)
    inside &= of[place] == of[at][:, None]
    short = np.where(inside, np.maximum(words[place] >> np.uint64(48), 1), 0).astype("<u2")
    ends = np.arange(len(at) + 1, dtype=np.int32) * 4 * _REACH
    return pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(short.tobytes())])


def _cut(bands: int, rows: int):
    """The wanted paragraphs of each text with their bands, placed words and the words around them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, texts, starts = batch.slice(at, 500).columns
                words, of = word_hashes(texts.to_pylist())
                shingles, owner = shingle_hashes(words, of)
                text = np.repeat(np.arange(len(texts)), starts.value_lengths().to_numpy())
                start = starts.flatten().to_numpy()
                if not len(start):
                    continue
                first, word = np.searchsorted(owner, text) + start, np.searchsorted(of, text) + start
                placed = mixed(words[word[:, None] + np.arange(WORDS)] + mixed(np.arange(WORDS, dtype=np.uint64)), 3)
                digest = mixed(placed.sum(axis=1, dtype=np.uint64), 6).astype(np.int64)
                columns = [
                    pa.StructArray.from_arrays([ids.take(pa.array(text)), pa.array(start)], ["doc", "start"]),
                    pa.array(digest),
                    _lists(band_hashes(shingles, first, bands, rows).astype(np.int64)),
                    _lists((placed >> np.uint64(32)).astype(np.uint32).astype(np.int32)),
                    _words_around(words, of, word),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "bands", "words", "around"])

    return cut


def common_reach(left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """How many words, outwards from a paragraph, two passages go on together.

    A passage ends where agreeing words outweigh others most, at the similarity's odds.
    """
    same = (left == right) & (left > 0)
    score = np.cumsum(np.where(same, 1.0, -similarity / (1 - similarity)), axis=1)
    return np.where(score.max(axis=1) > 0, score.argmax(axis=1) + 1, 0)


def _extend(similarity: float):
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, kept = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u2").reshape(-1, 2, _REACH) for c in ("own", "kept"))
            before, after = (common_reach(own[:, k], kept[:, k], similarity) for k in (0, 1))
            start = batch["start"].to_numpy()
            columns = [batch["doc"], pa.array(start - before), pa.array(start + _SURE + after), batch["keep_doc"]]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "start", "end", "keep_doc"])

    return extend


def to_passage_ends(gone: DataFrame, paragraphs: DataFrame, similarity: float) -> DataFrame:
    """Ranges ``doc, start, end, keep_doc`` that reach from the outer paragraphs of each passage to its ends."""
    order = Window.partitionBy("doc").orderBy("start")
    inner = (F.col("start") - F.lag("start").over(order) <= _SURE) & (F.lead("start").over(order) - F.col("start") <= _SURE)
    outer = gone.withColumn("inner", F.coalesce(inner, F.lit(False))).where("not inner").drop("inner")
    places = F.array(F.struct("doc", "start"), F.struct(F.col("keep_doc").alias("doc"), F.col("keep_start").alias("start")))
    asked = outer.select("doc", "start", "keep_doc", F.posexplode(places).alias("side", "id"))
    told = asked.join(paragraphs.select("id", "around"), "id").groupBy("doc", "start", "keep_doc")
    both = told.agg(*[F.max(F.when(F.col("side") == k, F.col("around"))).alias(name) for k, name in enumerate(("own", "kept"))])
    return both.mapInArrow(_extend(similarity), "doc long, start long, end long, keep_doc long")


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges ``doc, start, end, keep_doc`` with those that overlap or touch made one."""
    order = Window.partitionBy("doc").orderBy("start", "end")
    apart = F.col("start") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
    numbered = marked.withColumn("passage", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    found = numbered.groupBy("doc", "passage")
    return found.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("keep_doc").alias("keep_doc")).drop("passage")


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8, recall: float = 0.99, shortest: int = 40
) -> DataFrame:
    """One row per passage to remove: ``id, start, end, keep_id``.

    Ranges count the words of the text, split at ASCII white space, from 0 with the end
    exclusive; those of one document don't touch. ``keep_id`` is the smallest document
    that keeps part of the passage. Every exact passage of 50 words is found, and most
    with a few changed words; shorter ones, from ``shortest`` words, by chance. A
    passage that repeats within one document only stays. Texts that are null or shorter
    than a paragraph have no passages. Identifiers are whole numbers; a document without
    one is passed over, and rows repeated whole count as one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bands, rows = tune_bands(_ONE_CHANGE, recall)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body")).dropna()
    shared = texts.mapInArrow(_sketch(bands, rows, buckets), BLOCK_SQL).groupBy("bucket").applyInArrow(shared_records, SHARED_SQL)
    wanted = shared.groupBy(F.col("doc").alias("id")).agg(F.collect_set(F.shiftright("place", 16)).alias("starts"))
    schema = "id struct<doc: long, start: long>, digest long, bands array<long>, words array<int>, around binary"
    paragraphs = stored(texts.join(wanted, "id").select("id", "body", "starts").mapInArrow(_cut(bands, rows), schema), "paragraphs")

    once = paragraphs.select(F.col("digest").alias("id"), "bands", F.col("words").alias("shingles")).dropDuplicates(["id"])
    members = once.select("id", F.explode("bands").alias("bucket"))
    links = centred_links(members, once.select("id", "shingles"), similarity / (2 - similarity))
    classes = components(links).withColumnRenamed("id", "digest")
    member = F.coalesce("class_id", "digest")
    leaves = paragraphs.select("id", "digest").join(classes, "digest", "left").select("id", member.alias("digest"), member.alias("check"))
    kept = merged_runs(stored(leaves.distinct(), "paragraph-classes"), "smallest").where("id.doc <> keep_id.doc")
    gone = stored(kept.select("id.*", F.col("keep_id.doc").alias("keep_doc"), F.col("keep_id.start").alias("keep_start")), "repeated")

    ranges = gone.select("doc", "start", (F.col("start") + _SURE).alias("end"), "keep_doc")
    passages = joined_ranges(ranges.union(to_passage_ends(gone, paragraphs, similarity))).where(F.col("end") - F.col("start") >= shortest)
    return passages.select(F.col("doc").alias(id_col), "start", "end", F.col("keep_doc").alias("keep_id"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with an earlier one."""
    return repeated_passages(documents(spark, folder))
