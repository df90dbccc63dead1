"""Near-duplicate documents by DartMinHash.

A document is the weighted set of its five-word shingles, a shingle weighing as
often as it occurs. Darts are thrown at every shingle in a fixed random sequence;
each names a coordinate of the signature, and the earliest dart at a coordinate
stays. Two documents agree at a coordinate as often as their weighted Jaccard
similarity, and one document needs about ``k log k`` darts, however long it is.

Documents that agree on a whole band of coordinates are candidates. Within a band
each is compared with the one of smallest identifier: first with the smallest of all
bands, which joins most of a group of copies with one pair a member, then with those
that are still in another class. Where a band's bucket of three or more then still holds
several classes, all its members of different classes are compared, block by block, and
as many links are kept as connect those that are similar. Compared pairs are verified on
their whole shingle sets, and classes are the connected components of those that pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.llm.components import components
from streetcanopy.llm.exact_dedup import merged_runs
from streetcanopy.llm.hashing import mixed, shingle_hashes, text_slices, word_hashes
from streetcanopy.llm.tables import documents, stored
from streetcanopy.session import ship_package


def layered(shingles: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Tell repeats of a shingle in one text apart by their number.

    The weighted Jaccard similarity of two texts is then the plain one of these sets.
    """
    order = np.lexsort((shingles, owner))
    s, o = shingles[order], owner[order]
    new = np.concatenate([[True], (s[1:] != s[:-1]) | (o[1:] != o[:-1])])[: len(s)]
    place = np.arange(len(s))
    out = np.empty(len(s), np.uint64)
    out[order] = mixed(s + (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64), 3)
    return out


def dart_signatures(elements: np.ndarray, owner: np.ndarray, n: int, k: int) -> np.ndarray:
    """The ``n x k`` signatures of sets of unit-weight elements; rows of absent owners are 0.

    The times at which darts hit an element form a Poisson process that is the same
    wherever the element occurs. Only darts before a set's limit are thrown; a set
    that leaves a coordinate empty is tried again with twice the limit.
    """
    signature = np.zeros((n, k), np.uint64)
    sizes = np.bincount(owner, minlength=n)
    limit = k * (np.log(k) + 5) / np.maximum(sizes, 1)
    while len(elements):
        keys, times, names = [], [], []
        live, time, throw = np.arange(len(elements)), np.zeros(len(elements)), 0
        while len(live):
            h = mixed(elements[live], 100 + throw)
            time = time - np.log(((h >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            on = time < limit[owner[live]]
            live, time, h = live[on], time[on], h[on]
            name = mixed(h, 4)
            keys.append(owner[live] * k + (name % np.uint64(k)).astype(np.int64))
            times.append(time)
            names.append(name)
            throw += 1
        key, time, name = map(np.concatenate, (keys, times, names))
        order = np.lexsort((time, key))
        key, name = key[order], name[order]
        first = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
        signature.reshape(-1)[key[first]] = name[first]
        filled = np.bincount(key[first] // k, minlength=n)
        again = filled[owner] < k
        elements, owner = elements[again], owner[again]
        limit *= 2
    return signature


def signatures(docs: DataFrame, id_col: str, text_col: str, bands: int, rows: int) -> DataFrame:
    """``id, digest, check, bands, shingles`` of every document that has an identifier and a word."""
    ship_package(docs.sparkSession)
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).where("id is not null")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            words, of = word_hashes(texts)
            shingles, owner = shingle_hashes(words, of)
            elements = layered(shingles, owner)
            found = dart_signatures(elements, owner, len(texts), bands * rows).reshape(-1, bands, rows)
            band = np.zeros(found.shape[:2], np.uint64)
            for r in range(rows):
                band = mixed(band ^ found[:, :, r], r)
            band = mixed(band + np.arange(bands, dtype=np.uint64), 5).astype(np.int64)
            ends = np.searchsorted(owner, np.arange(len(texts) + 1))
            word_ends = np.searchsorted(of, np.arange(len(texts) + 1))
            out = []
            for k in np.flatnonzero(np.diff(ends)):
                own = words[word_ends[k] : word_ends[k + 1]]
                at = np.arange(len(own), dtype=np.uint64)
                both = [int((mixed(own + mixed(at, s), s)).sum(dtype=np.uint64).astype(np.int64)) for s in (6, 7)]
                out.append((ids[k].as_py(), *both, band[k], (elements[ends[k] : ends[k + 1]] >> np.uint64(32)).astype(np.uint32).astype(np.int32)))
            if out:
                types = [ids.type, pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())]
                columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "check", "bands", "shingles"])

    id_type = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(sign, f"id {id_type}, digest long, check long, bands array<long>, shingles array<int>")


def neighbour_pairs(members: DataFrame, reach: int) -> DataFrame:
    """Distinct pairs ``a < b`` of members that lie within ``reach`` places in a bucket's random order.

    ``members`` has ``bucket, id``. Rows are dealt by ranges of bucket and order, so
    a huge bucket is spread over many tasks. Pairs across the cut between two tasks
    are left to ``crossing_links``.
    """
    id_type = members.schema["id"].dataType.simpleString()
    ordered = members.withColumn("place", F.xxhash64("id", "bucket"))
    ordered = ordered.repartitionByRange("bucket", "place").sortWithinPartitions("bucket", "place", "id")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            carried = 0 if last is None else last.num_rows
            bucket, ids = table["bucket"].to_numpy(), table["id"].to_numpy()
            for step in range(1, reach + 1):
                same = np.flatnonzero(bucket[:-step] == bucket[step:])
                same = same[same + step >= carried]
                a, b = ids[same], ids[same + step]
                off = a != b
                low, high = np.minimum(a, b)[off], np.maximum(a, b)[off]
                yield pa.RecordBatch.from_pydict({"a": low, "b": high})
            last = table.slice(max(0, table.num_rows - reach)).to_batches()[0] if table.num_rows else None

    return ordered.select("bucket", "id").mapInArrow(pair, f"a {id_type}, b {id_type}").distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs whose sets (``id, shingles``) have a Jaccard similarity of ``least`` or more."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    close = shared >= least * (F.size("left") + F.size("right") - shared)
    return pairs.join(left, "a").join(right, "b").where(close).select("a", "b")


def common_counts(elements: np.ndarray, owner: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of elements that each set named in ``left`` has in common with each in ``right``."""
    _, at, uses = np.unique(elements, return_inverse=True, return_counts=True)
    at, owner = at[uses[at] > 1], owner[uses[at] > 1]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    at = np.cumsum(np.diff(at, prepend=at[:1]) > 0)
    counts, most = np.zeros((len(left), len(right)), np.float32), 4096
    for start in range(0, int(at[-1]) + 1 if len(at) else 0, most):
        low, high = np.searchsorted(at, [start, start + most])
        has = np.zeros((max(left.max(), right.max()) + 1, at[high - 1] - start + 1), np.float32)
        has[owner[low:high], at[low:high] - start] = 1
        counts += has[left] @ has[right].T
    return counts


def joining_links(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers of as few of the links between ``left`` and ``right`` as connect all that the links connect."""
    names, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    link = np.full((len(names), len(names)), -1, np.int32)
    link[a, b] = link[b, a] = np.arange(len(left))
    reached, kept = np.zeros(len(names), bool), []
    for first in range(len(names)):
        waiting = [] if reached[first] else [first]
        reached[first] = True
        while waiting:
            row = link[waiting.pop()]
            new = np.flatnonzero((row >= 0) & ~reached)
            reached[new] = True
            kept.append(row[new])
            waiting.extend(new.tolist())
    return np.sort(np.concatenate(kept)) if kept else np.zeros(0, np.int32)


def crossing_links(members: DataFrame, sets: DataFrame, classes: DataFrame, least: float, block: int = 1000) -> DataFrame:
    """Similar pairs ``a < b`` that share a bucket and connect different ``classes``.

    Only buckets that hold several classes are looked at. Their members are dealt to
    blocks, and every two blocks of a bucket meet in one group, so each pair is
    compared however many members a bucket has. Of the similar pairs in a group, those
    between classes that others connect already are left out.
    """
    id_type = members.schema["id"].dataType.simpleString()
    placed = members.join(classes, "id", "left").select("bucket", "id", F.coalesce("class_id", "id").alias("class_id"))
    mixed_buckets = placed.groupBy("bucket").agg(
        F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.ceil(F.count("*") / block).cast("int").alias("blocks")
    )
    dealt = placed.join(mixed_buckets.where("low <> high").select("bucket", "blocks"), "bucket")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("id", F.lit(1)), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("bucket", "id", "class_id", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, of, own = (table[c].to_numpy() for c in ("id", "class_id", "own"))
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        if not len(left) or not len(right):
            return pa.table({"a": table["id"][:0], "b": table["id"][:0]})
        sizes = table["shingles"].combine_chunks().value_lengths().to_numpy()
        owner = np.repeat(np.arange(len(ids)), sizes)
        shared = common_counts(table["shingles"].combine_chunks().flatten().to_numpy(), owner, left, right)
        close = shared >= least * (sizes[left][:, None] + sizes[right] - shared)
        x, y = np.nonzero(close & (of[left][:, None] != of[right]))
        x, y = left[x], right[y]
        kept = joining_links(of[x], of[y])
        x, y = x[kept], y[kept]
        swap = ids[x] > ids[y]
        low, high = np.where(swap, y, x), np.where(swap, x, y)
        return pa.table({"a": table["id"].take(pa.array(low)), "b": table["id"].take(pa.array(high))})

    found = dealt.join(sets, "id").groupBy("bucket", "i", "j").applyInArrow(compare, f"a {id_type}, b {id_type}")
    return found.distinct()


def centre_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of the smallest member of a bucket and each of the others."""
    centres = members.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    return members.join(centres.drop("last"), "bucket").where("id > a").select("a", F.col("id").alias("b")).distinct()


def apart(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose two members are not in one of the ``classes`` (``id, class_id``)."""
    of_a = classes.select(F.col("id").alias("a"), F.col("class_id").alias("class_a"))
    of_b = classes.select(F.col("id").alias("b"), F.col("class_id").alias("class_b"))
    return pairs.join(of_a, "a", "left").join(of_b, "b", "left").where("class_a is null or class_b is null or class_a <> class_b").select("a", "b")


def centred_links(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links as in ``similar_links``, found from the smallest member of every bucket."""
    centres = F.sort_array(F.collect_set("a")).alias("centres")
    near_to = stored(centre_pairs(members).groupBy("b").agg(centres), "centres")
    first = stored(similar_pairs(near_to.select(F.col("centres")[0].alias("a"), "b"), sets, least), "similar")
    others = near_to.where("size(centres) > 1").select(F.explode(F.expr("slice(centres, 2, size(centres))")).alias("a"), "b")
    near = first.union(stored(similar_pairs(apart(others, components(first)), sets, least), "similar"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 2").drop("n")
    several = members.join(sizes, "bucket")
    return near.union(stored(crossing_links(several, sets, components(near), least), "crossing"))


def similar_links(members: DataFrame, sets: DataFrame, least: float, reach: int) -> DataFrame:
    """Verified pairs that connect all members (``bucket, id``) which share a bucket and are similar.

    Of two similar members that share a bucket, either the pair itself is a link or
    other links join them.
    """
    near = stored(similar_pairs(neighbour_pairs(members, reach), sets, least), "similar")
    return near.union(stored(crossing_links(members, sets, components(near), least), "crossing"))


def near_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = 0.8,
    bands: int = 20,
    rows: int = 4,
) -> DataFrame:
    """``id, class_id, n_links`` for every document; a class is named by its smallest identifier.

    Documents of equal words form one node of the search, so copies add no pairs.
    With 20 bands of 4 coordinates two documents of similarity 0.8 share a band with
    a probability above 0.9999. A document without a word (null and empty texts) is a
    class of its own; one without an identifier is left out; rows that repeat an
    identifier are one document. ``n_links`` counts the links by which the node was
    joined to its class, not all documents similar to it.
    """
    signed = stored(signatures(docs, id_col, text_col, bands, rows), "signatures")
    members = stored(merged_runs(signed.select("id", "digest", "check"), "smallest"), "members")
    nodes = members.where("id = keep_id").select("id").distinct()
    picked = signed.join(nodes, "id", "left_semi")
    buckets = picked.select("id", F.explode("bands").alias("bucket"))
    links = centred_links(buckets, signed.select("id", "shingles").dropDuplicates(["id"]), similarity)
    classes = components(links).withColumnRenamed("id", "keep_id")
    counts = links.select(F.explode(F.array("a", "b")).alias("keep_id")).groupBy("keep_id").agg(F.count("*").alias("n_links"))
    known = nodes.withColumnRenamed("id", "keep_id").join(classes, "keep_id", "left").join(counts, "keep_id", "left")
    found = members.join(known, "keep_id").groupBy("id").agg(
        F.min(F.coalesce("class_id", "keep_id")).alias("class_id"), F.max(F.coalesce("n_links", F.lit(0))).alias("n_links")
    )
    every = docs.select(F.col(id_col).alias("id")).where("id is not null").distinct()
    return every.join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class, the one with the smallest identifier, with all its columns.

    Documents without an identifier or a word stay; rows that repeat an identifier stay or go together.
    """
    gone = near_classes(docs, id_col, text_col).where(F.col("class_id") != F.col(id_col)).select(F.col(id_col).alias("_gone"))
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def near_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicate documents."""
    return near_classes(documents(spark, folder))
