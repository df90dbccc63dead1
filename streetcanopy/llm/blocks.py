"""Compact rows for sending many small records between tasks.

A record says that a place in a document has some hash. Records are packed by
bucket of their hash, so Spark moves one row per task and bucket where it would
otherwise move one per record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from streetcanopy.llm.hashing import mixed

def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Whether each row of sorted columns differs from the one before."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def smallest(doc: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row, the smallest document with equal keys, and the number of its group."""
    order = np.lexsort((doc, *keys))
    new = group_starts(*[k[order] for k in keys])
    group = np.empty(len(doc), np.int64)
    group[order] = np.cumsum(new) - 1
    return doc[order][new][group] if len(doc) else doc, group


def _narrow(values: np.ndarray) -> tuple[int, int, bytes]:
    """Integers as offsets from the least, in as few bytes as they need."""
    base = int(values.min()) if len(values) else 0
    offsets = (values - base).astype(np.uint64)
    width = next(w for w in (1, 2, 4, 8) if not len(values) or int(offsets.max()) < 1 << 8 * w)
    return base, width, offsets.astype(f"<u{width}").tobytes()


BLOCK_SQL = (
    "bucket int, n int, doc_base long, doc_width int, step_base long, step_width int, hash binary, length long, packed binary"
)
_NAMES = [field.split()[0] for field in BLOCK_SQL.split(", ")]
_KINDS = [pa.int32(), pa.int32(), *[pa.int64(), pa.int32()] * 2, pa.binary(), pa.int64(), pa.binary()]
_HASH_BYTES = 6


def pack_blocks(runs: dict[str, np.ndarray], bucket: np.ndarray, bodies: list[bytes] | None = None) -> pa.RecordBatch:
    """Pack records into one row per bucket, with the bytes that belong to each if there are any.

    Six bytes of the hash are kept: within a bucket they tell records apart. All else
    repeats or grows in small steps and is compressed.
    """
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(group_starts(bucket[order])) if len(order) else []
    rows = []
    for rows_of in np.split(order, cuts[1:]) if len(order) else []:
        part = {k: v[rows_of] for k, v in runs.items()}
        doc_base, doc_width, doc = _narrow(part["doc"])
        step_base, step_width, step = _narrow(np.diff(part["start"], prepend=0))
        hashes = part["hash"].astype("<u8").view("u1").reshape(-1, 8)[:, :_HASH_BYTES].tobytes()
        body = [] if bodies is None else [bodies[k] for k in rows_of]
        data = b"".join([doc, step, part["size"].astype("u1").tobytes(), part["point"].astype("u1").tobytes(), *body])
        packed = pa.compress(data, codec="zstd", asbytes=True)
        rows.append((int(bucket[rows_of[0]]), len(rows_of), doc_base, doc_width, step_base, step_width, hashes, len(data), packed))
    columns = zip(*rows) if rows else [[]] * len(_KINDS)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _KINDS)], _NAMES)


def unpack_blocks(table: pa.Table) -> dict[str, np.ndarray]:
    """The records of several rows together; ``body`` has all their bytes in the same order."""
    parts: dict[str, list[np.ndarray]] = {k: [] for k in ("doc", "start", "size", "point", "hash", "body")}
    for row in table.to_pylist():
        data = np.frombuffer(pa.decompress(row["packed"], row["length"], "zstd", asbytes=True), "u1")
        n, at = row["n"], 0
        columns = []
        for width in (row["doc_width"], row["step_width"], 1, 1):
            columns.append(data[at : at + n * width].view(f"<u{width}").astype(np.int64))
            at += n * width
        hashes = np.zeros((n, 8), "u1")
        hashes[:, :_HASH_BYTES] = np.frombuffer(row["hash"], "u1").reshape(n, _HASH_BYTES)
        start = np.cumsum(columns[1] + row["step_base"])
        found = (columns[0] + row["doc_base"], start, columns[2], columns[3], hashes.view("<u8")[:, 0], data[at:])
        for values, column in zip(parts.values(), found):
            values.append(column)
    return {k: np.concatenate(v) for k, v in parts.items()}


SHARED_SQL = "doc long, place long"


def read_place(place: np.ndarray) -> dict[str, np.ndarray]:
    return {"start": place >> 16, "size": place >> 8 & 255, "point": place & 255}


def sifted(runs: dict[str, np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    """Pack records so that ``shared_records`` can find the hashes that several documents have.

    A hash that several documents here share is known to be shared: one record of it
    is sent on for other tasks to see (size 0), and all of them go to a bucket below
    zero. However common a hash is, its bucket gets one record per task's block.
    """
    least, group = smallest(runs["doc"], runs["hash"])
    shared = np.zeros(len(least), bool)
    shared[group[runs["doc"] > least]] = True
    shared = shared[group]
    bucket = (mixed(runs["hash"], 8) % np.uint64(buckets)).astype(np.int64)
    _, first = np.unique(group[shared], return_index=True)
    signal = np.flatnonzero(shared)[first]
    yield pack_blocks({k: v[shared] for k, v in runs.items()}, -1 - bucket[shared])
    told = {k: np.concatenate([v[~shared], v[signal]]) for k, v in runs.items()}
    told["size"][len(told["size"]) - len(signal) :] = 0
    yield pack_blocks(told, np.concatenate([bucket[~shared], bucket[signal]]))


def shared_records(table: pa.Table) -> pa.Table:
    """The records of one bucket whose hash occurs in several documents.

    Start, size and point of a record travel as one number; ``read_place`` takes them apart.
    """
    runs = unpack_blocks(table)
    keep = np.ones(len(runs["doc"]), bool)
    if table["bucket"][0].as_py() >= 0:
        least, group = smallest(runs["doc"], runs["hash"])
        shared = np.zeros(len(keep), bool)
        shared[group[(runs["doc"] > least) | (runs["size"] == 0)]] = True
        keep = shared[group] & (runs["size"] > 0)
    return pa.table({"doc": runs["doc"][keep], "place": (runs["start"] << 16 | runs["size"] << 8 | runs["point"])[keep]})
