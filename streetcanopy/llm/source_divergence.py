"""Compare the sources of each language by their use of words.

Counting words of a large corpus by source moves far more rows than the report
keeps, so only 64-bit digests of the words are shuffled. The words themselves stay
in a stored table of partial counts. They are read again for the digests that were
kept: the least and the greatest word of a digest show whether two words share it,
in which case its counts are split by word, and the few words of the report get
their text back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetcanopy.llm.letter_runs import any_script, letter_runs, slices
from streetcanopy.llm.tables import documents, stored
from streetcanopy.session import ship_package

#: Bits of the filter that finds rows with a kept digest: 4 MB, however many there are.
FILTER_BITS = 1 << 25
#: Cells of the table of terms by sources that one task holds.
TASK_CELLS = 400_000
_PARTS = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """Partial counts ``lang, source, term, n, docs`` of ``docs(lang, source, body)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "body"):
            owner, word, terms = letter_runs(part.column("body"), any_script)
            if not len(word):
                continue
            lang, source = part.column("lang").dictionary_encode(), part.column("source").dictionary_encode()
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            in_doc, times = np.unique(owner * len(terms) + word, return_counts=True)
            doc, word = np.divmod(in_doc, len(terms))
            keys, which = np.unique(group[doc] * len(terms) + word, return_inverse=True)
            group, word = np.divmod(keys, len(terms))
            lang_no, source_no = np.divmod(group, len(source.dictionary))
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": lang.dictionary.take(pa.array(lang_no)),
                    "source": source.dictionary.take(pa.array(source_no)),
                    "term": terms.take(pa.array(word)),
                    "n": np.bincount(which, times).astype(np.int64),
                    "docs": np.bincount(which),
                }
            )

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _frequent(counts: DataFrame, key: list[str], least_docs: int) -> DataFrame:
    """Sum counts by source and keep the keys that enough documents of the language have."""
    per_source = counts.repartition(*key).groupBy(*key, "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    same = Window.partitionBy(*key)
    return (
        per_source.withColumn("docs", F.sum("docs").over(same))
        .withColumn("first", F.row_number().over(same.orderBy("source")) == 1)
        .where(F.col("docs") >= least_docs)
        .drop("docs")
    )


def _words_of(counts: DataFrame, kept: DataFrame) -> DataFrame:
    """``digest, term, other``: the least and the greatest word of every kept digest.

    A bit map of fixed size holds back most other rows before anything is shuffled.
    """
    place = f"pmod(digest, {FILTER_BITS})"
    words = kept.selectExpr(f"{place} div 32 AS w", f"shiftleft(1L, int({place} % 32)) AS b")
    found = words.groupBy("w").agg(F.bit_or("b").alias("b")).toPandas()
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[found["w"].to_numpy(np.int64)] = found["b"].to_numpy(np.int64)
    shared = counts.sparkSession.sparkContext.broadcast(np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value[batch.column("digest").to_numpy() % FILTER_BITS]))

    near = counts.select("digest", "term").mapInArrow(likely, "digest long, term string")
    least = near.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("other"))
    return least.join(kept.select("digest").distinct(), "digest", "left_semi")


def _share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * count / total)`` without leaving 64 bits."""
    out, rest = np.zeros_like(count), count
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Distances between all sources of a language over one bucket of its terms.

    Also the terms that each source uses most beyond its language: the ten with the
    greatest distance, and those equal to the tenth.
    """
    groups = groups.sort_by("source")
    names, lang = groups["source"].combine_chunks(), groups["lang"][0].as_py()
    columns = {"source": [], "other": [], "digest": [], "split": [], "value": []}

    def emit(n: int, **values) -> None:
        for name, column in columns.items():
            column.append(pa.array(values[name]) if name in values else pa.nulls(n))

    digest, split = terms["digest"].to_numpy(), terms["split"].combine_chunks().dictionary_encode()
    splits = pc.fill_null(split.indices, -1).to_numpy(zero_copy_only=False).astype(np.int64)
    keys, row = np.unique(np.stack([digest, splits]), axis=1, return_inverse=True)
    count = np.zeros((keys.shape[1], len(names)), np.int64)
    if len(terms):
        count[row.ravel(), pc.index_in(terms["source"].combine_chunks(), names).to_numpy()] = terms["n"].to_numpy()
    size, kept_terms = groups["size"].to_numpy(), max(groups["terms"][0].as_py(), 1)
    p = _share(count + 2, size + 2 * kept_terms)
    for k in range(len(names) - 1):
        values = _distance(p[:, k + 1 :], p[:, k : k + 1]).sum(0)
        emit(len(values), source=pa.array([names[k].as_py()] * len(values)), other=names[k + 1 :], value=values)
    q = _share(count.sum(1) + 2, size.sum() + 2 * kept_terms)
    for k in range(len(names)):
        more = np.flatnonzero((count[:, k] > 0) & (p[:, k] > q))
        value = _distance(p[more, k], q[more])
        if len(value) > 10:
            top = value >= np.partition(value, -10)[-10]
            more, value = more[top], value[top]
        texts = split.dictionary.take(pa.array(keys[1, more], mask=keys[1, more] < 0))
        emit(len(more), source=pa.array([names[k].as_py()] * len(more), pa.string()), digest=keys[0, more], split=texts, value=value)
    types = {"source": pa.string(), "other": pa.string(), "digest": pa.int64(), "split": pa.string(), "value": pa.int64()}
    joined = {n: pa.chunked_array([c.cast(types[n]) for c in v], types[n]) for n, v in columns.items()}
    return pa.table({"lang": pa.array([lang] * len(joined["value"]), pa.string()), **joined})


def compare_sources(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_docs: int = 10,
    top: int = 10,
    digest_bits: int = 64,
) -> DataFrame:
    """``lang, source, part, item, value, rank``.

    Words are runs of letters and of characters beyond ASCII, with A-Z in lower case;
    each language keeps those in at least ``least_docs`` of its documents. A word's
    share in a source is smoothed and counted in parts of a billion. Rows of part
    ``pair`` give the distance to every other source of the language, summed over all
    kept words; rows of part ``term`` give the ``top`` (at most ten) words that the
    source uses more than its language does. Ranks start from 1 in each source and part.

    Null texts, languages and sources count as empty; a source without kept words
    still has its pairs. Repeated rows count each time. An empty table gives no rows,
    and further columns are ignored. Results don't depend on ``digest_bits``.
    """
    ship_package(docs.sparkSession)

    def text(name: str, alias: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(alias)

    rows = docs.select(text(lang_col, "lang"), text(source_col, "source"), text(text_col, "body"))
    digest = F.shiftright(F.xxhash64("term"), 64 - digest_bits)
    counts = stored(term_counts(rows).withColumn("digest", digest), "term-counts")
    kept = stored(_frequent(counts.drop("term"), ["lang", "digest"], least_docs), "frequent-terms")
    words = stored(_words_of(counts, kept), "term-texts")
    kept = kept.withColumn("split", F.lit(None).cast("string"))
    shared = words.where("term < other").select("digest")
    if not shared.isEmpty():
        by_word = counts.join(shared, "digest", "left_semi").withColumnRenamed("term", "split")
        apart = _frequent(by_word, ["lang", "digest", "split"], least_docs)
        kept = stored(kept.join(shared, "digest", "left_anti").unionByName(apart), "frequent-terms")

    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.count_if("first").alias("own"))
    by_lang = Window.partitionBy("lang")
    groups = (
        rows.select("lang", "source")
        .distinct()
        .join(sizes, ["lang", "source"], "left")
        .withColumns({"size": F.coalesce("size", F.lit(0)), "terms": F.coalesce(F.sum("own").over(by_lang), F.lit(0))})
        .withColumn("buckets", F.ceil(F.greatest(F.col("terms") * F.count("*").over(by_lang) / TASK_CELLS, F.lit(1))).cast("int"))
        .drop("own")
    )
    groups = stored(groups, "term-groups")
    spread = kept.join(groups.select("lang", "buckets").distinct(), "lang")
    spread = spread.withColumn("bucket", F.pmod(F.xxhash64("digest"), "buckets").cast("int"))
    everywhere = groups.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)))
    found = stored(
        spread.select("lang", "bucket", "source", "digest", "split", "n")
        .groupBy("lang", "bucket")
        .cogroup(everywhere.groupBy("lang", "bucket"))
        .applyInArrow(_compare, "lang string, source string, other string, digest long, split string, value long"),
        "source-distances",
    )

    pairs = found.where("other is not null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    ends = F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item")))
    pairs = pairs.select("lang", F.inline(ends), "value").withColumn("part", F.lit("pair"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    best = found.where("digest is not null").withColumn("rank", F.rank().over(by_value)).where(F.col("rank") <= top)
    named = best.join(words.select("digest", "term"), "digest").withColumn("item", F.coalesce("split", "term"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    named = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).withColumn("part", F.lit("term"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", F.row_number().over(order)).select(columns).unionByName(named.select(columns))


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the words that set each apart."""
    return compare_sources(documents(spark, folder))
