"""Remove byte strings that an earlier document already has.

A byte goes when it lies in a 50-byte string that also starts in a document with a
smaller identifier. Finding these strings means sorting all suffixes of the corpus
to a depth of 50 bytes, which is done blockwise, one bucket of suffixes at a time:

1. Every 50-byte string holds a sample point: the start of its 16-byte string of
   least hash. Equal strings have it at the same place, so sample points play the
   part of a difference cover. Suffixes in a row that share a sample point form a run.
2. Sample points that only one document has rule out their runs. This leaves a small
   part of the text, and only that is sorted.
3. Runs are dealt to buckets by sample point, so equal suffixes meet. A bucket ranks
   the cover (every eighth place, counted from the sample point) once, then sorts its
   suffixes by their first bytes and settles longer ties by the rank of the next cover
   place and the last bytes. The smallest document of equal suffixes keeps them.

Tasks first settle what they can among their own documents and pass on one
representative, so a passage in a third of all documents doesn't fill one bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.llm.blocks import BLOCK_SQL, SHARED_SQL, group_starts, pack_blocks, read_place, shared_records, sifted, smallest, unpack_blocks
from streetcanopy.llm.hashing import mixed, sliding_min, span_hashes
from streetcanopy.llm.tables import documents
from streetcanopy.session import ship_package

DEPTH, SAMPLE, COVER = 50, 16, 8
_PLACE = 24
_PIECE = 4_000_000


def suffix_runs(data: np.ndarray, owner_end: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of suffixes of several texts laid end to end, without those that cross a text's end.

    ``start`` and ``size`` give the first suffix and their number, ``point`` how far
    the sample point lies behind the first, ``hash`` its hash.
    """
    n = len(data) - DEPTH + 1
    if n <= 0:
        none = np.empty(0, np.int64)
        return {"start": none, "size": none, "point": none, "hash": none.astype(np.uint64)}
    at = np.arange(len(data) - SAMPLE + 1)
    hashes = span_hashes(data, at, at + SAMPLE)
    low = np.uint64((1 << _PLACE) - 1)
    point = sliding_min((hashes & ~low) | at.astype(np.uint64), DEPTH - SAMPLE + 1)[:n] & low
    inside = np.ones(n, bool)
    for end in owner_end:
        inside[max(0, end - DEPTH + 1) : end] = False
    suffix = np.flatnonzero(inside)
    point = point[suffix].astype(np.int64)
    new = np.concatenate([[True], (point[1:] != point[:-1]) | (np.diff(suffix) > 1)])[: len(suffix)]
    first = np.flatnonzero(new)
    start = suffix[first]
    size = np.diff(np.concatenate([first, [len(suffix)]]))
    return {"start": start, "size": size, "point": point[first] - start, "hash": hashes[point[first]]}


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of about ``_PIECE`` bytes together: bytes, end of each text, its document and its offset there.

    A longer text comes in pieces that overlap, so that each suffix is in just one.
    """
    docs, offsets, parts, size = [], [], [], 0

    def together():
        return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]), np.array(docs), np.array(offsets)

    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1)):
            body = (text.as_py() or "").encode("utf-8", "surrogatepass")
            for offset in range(0, max(1, len(body) - DEPTH + 1), _PIECE):
                parts.append(body[offset : offset + _PIECE + DEPTH - 1])
                docs.append(doc.as_py())
                offsets.append(offset)
                size += len(parts[-1])
                if size >= _PIECE:
                    yield together()
                    docs, offsets, parts, size = [], [], [], 0
    if parts:
        yield together()


def _find_points(buckets: int):
    """Pack the runs of all texts by sample point."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, ends, docs, offsets in _pieces(batches):
            runs = suffix_runs(data, ends)
            of = np.searchsorted(ends, runs["start"], "right")
            begins = np.concatenate([[0], ends[:-1]])
            yield from sifted(runs | {"doc": docs[of], "start": runs["start"] - begins[of] + offsets[of]}, buckets)

    return find


def _cut_runs(buckets: int):
    """Cut the remaining runs out of their texts and pack them by sample point.

    Of equal runs here only those of the smallest document are sent on; the others
    are settled and go to a bucket below zero.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bodies, size = [], [], 0

        def packed():
            runs = {k: np.concatenate([h[k] for h in held]) for k in held[0]}
            data = np.frombuffer(b"".join(bodies), np.uint8)
            begin = np.concatenate([[0], np.cumsum(runs["size"] + DEPTH - 1)[:-1]])
            runs["hash"] = span_hashes(data, begin + runs["point"], begin + runs["point"] + SAMPLE)
            least, _ = smallest(runs["doc"], span_hashes(data, begin, begin + runs["size"] + DEPTH - 1), runs["size"])
            bucket = (mixed(runs["hash"], 9) % np.uint64(buckets)).astype(np.int64)
            done = runs["doc"] > least
            yield pack_blocks({k: v[done] for k, v in runs.items()}, -1 - bucket[done])
            open_bodies = [bodies[k] for k in np.flatnonzero(~done)]
            yield pack_blocks({k: v[~done] for k, v in runs.items()}, bucket[~done], open_bodies)

        for batch in batches:
            for doc, text, runs in zip(*batch.columns):
                if not runs.is_valid:
                    continue
                body, one = text.as_py().encode("utf-8", "surrogatepass"), read_place(runs.values.to_numpy())
                held.append(one | {"doc": np.full(len(runs), doc.as_py())})
                cuts = zip(one["start"].tolist(), (one["start"] + one["size"] + DEPTH - 1).tolist())
                bodies.extend([body[a:b] for a, b in cuts])
                size += int(one["size"].sum()) + (DEPTH - 1) * len(runs)
                if size >= 2 * _PIECE:
                    yield from packed()
                    held, bodies, size = [], [], 0
        if held:
            yield from packed()

    return cut


def _words(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as one number that sorts like them."""
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)[at]).view(">u8")[:, 0].astype(np.uint64)


def earlier_suffixes(data: np.ndarray, doc: np.ndarray, size: np.ndarray, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes of the given runs; return run and place of those that a smaller document has."""
    begin = np.concatenate([[0], np.cumsum(size + DEPTH - 1)[:-1]]).astype(np.int64)
    run = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size)
    suffix = begin[run] + place
    cover = suffix + (point[run] - place) % COVER
    samples, at = np.unique(cover, return_inverse=True)
    keys = [_words(data, samples + k) for k in (34, 32, 24, 16, 8, 0)]
    order = np.lexsort(keys)
    rank = np.empty(len(samples), np.int64)
    rank[order] = np.cumsum(group_starts(*[k[order] for k in keys]))
    least, _ = smallest(doc[run], _words(data, suffix + DEPTH - 8), rank[at], _words(data, suffix), (point[run] - place) % COVER)
    gone = doc[run] > least
    return run[gone], place[gone]


def _repeated_spans(table: pa.Table) -> pa.Table:
    """Document and place of the bytes of one bucket's runs that go: ``start << 8 | length``."""
    runs = unpack_blocks(table)
    doc, start, size = runs["doc"], runs["start"], runs["size"]
    if table["bucket"][0].as_py() < 0:
        return pa.table({"doc": doc, "span": start << 8 | size + DEPTH - 1})
    begin = np.concatenate([[0], np.cumsum(size + DEPTH - 1)[:-1]]).astype(np.int64)
    least, group = smallest(doc, span_hashes(runs["body"], begin, begin + size + DEPTH - 1), size)
    whole = doc > least
    by_group = np.lexsort((doc, group))
    first, of = by_group[group_starts(group[by_group])], group
    body = np.concatenate([runs["body"][begin[k] : begin[k] + size[k] + DEPTH - 1] for k in first])
    run, place = earlier_suffixes(body, doc[first], size[first], runs["point"][first])
    new = group_starts(run, place - np.arange(len(place)))
    edge = np.flatnonzero(new)
    run, low, high = run[edge], place[edge], place[np.concatenate([edge[1:], [len(place)]]) - 1] if len(edge) else place[edge]
    keepers = np.flatnonzero(~whole)
    order = np.argsort(run, kind="stable")
    left, right = (np.searchsorted(run[order], of[keepers], side) for side in ("left", "right"))
    times = right - left
    who = np.repeat(keepers, times)
    which = order[np.repeat(left, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
    return pa.table(
        {
            "doc": np.concatenate([doc[whole], doc[who]]),
            "span": np.concatenate([start[whole] << 8 | size[whole] + DEPTH - 1, start[who] + low[which] << 8 | high[which] - low[which] + DEPTH]),
        }
    )


def _merged(spans: list[int]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for s in sorted((s >> 8, (s >> 8) + (s & 255)) for s in spans):
        if out and s[0] <= out[-1][1]:
            out[-1][1] = max(out[-1][1], s[1])
        else:
            out.append(list(s))
    return [(a, b) for a, b in out]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, spans, rest`` per document: the removed byte ranges and the bytes that stay.

    Texts count as UTF-8, a null text as empty. Identifiers are whole numbers and name
    one text each; rows repeated whole are treated alike. A document without an
    identifier has no place in the order: it stays whole and takes nothing from others.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    points = texts.where("id is not null").mapInArrow(_find_points(buckets), BLOCK_SQL)
    shared = points.groupBy("bucket").applyInArrow(shared_records, SHARED_SQL)
    runs = shared.groupBy(F.col("doc").alias("id")).agg(F.collect_list("place").alias("runs"))
    # A left join here too: both joins then read one and the same shuffle of the texts.
    cut = texts.join(runs, "id", "left").select("id", "body", "runs").mapInArrow(_cut_runs(buckets), BLOCK_SQL)
    spans = cut.groupBy("bucket").applyInArrow(_repeated_spans, "doc long, span long")
    gone = spans.groupBy(F.col("doc").alias("id")).agg(F.collect_list("span").alias("gone"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, found in zip(*batch.columns):
                body = text.as_py().encode("utf-8", "surrogatepass")
                removed = _merged(found.as_py() or [])
                edges = [0, *[x for span in removed for x in span], len(body)]
                rest = b"".join([body[a:b] for a, b in zip(edges[::2], edges[1::2])])
                out.append({"id": doc.as_py(), "n_bytes": len(body), "spans": [{"start": a, "end": b} for a, b in removed], "rest": rest})
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(span)), ("rest", pa.binary())])
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = "id long, n_bytes long, spans array<struct<start: long, end: long>>, rest binary"
    found = texts.join(gone, "id", "left").select("id", "body", "gone").mapInArrow(strip, schema)
    return found.withColumnRenamed("id", id_col)


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to earlier ones, and a digest of what it keeps."""
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        length.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )
