"""A keyed store of token ids.

Documents are dealt out by ranges of their identifiers, encoded and packed into
shards. A shard is one row of a Parquet table: the raw ids of its documents one
after another, and an index from document key to place in them. The index is a
minimal perfect hash, so it holds no keys: a key is hashed to its slot in constant
time, and the fingerprint stored there tells a document of the shard from any
other key. Shards have a bounded number of ids, so neither writing nor reading
holds more than one of them in memory.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetcanopy.llm.hashing import mixed
from streetcanopy.llm.tables import documents
from streetcanopy.session import run_scratch, ship_package

_SHARD = pa.schema(
    [
        ("first_key", pa.int64()),
        ("last_key", pa.int64()),
        ("part", pa.int64()),
        ("n_ids", pa.int64()),
        ("id_bytes", pa.int32()),
        ("keys", pa.binary()),
        ("levels", pa.list_(pa.binary())),
        ("fingerprints", pa.binary()),
        ("rows", pa.binary()),
        ("ends", pa.binary()),
        ("ids", pa.binary()),
    ]
)
_SHARD_SQL = (
    "first_key long, last_key long, part long, n_ids long, id_bytes int, keys binary, levels array<binary>, "
    "fingerprints binary, rows binary, ends binary, ids binary"
)


class KeyIndex:
    """Minimal perfect hash of distinct keys.

    Each level is a row of bits. A key that lands alone on a bit owns it; keys that
    collide try the next level. A key's slot is the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = [np.cumsum(bits, dtype=np.int64) for bits in levels]
        base = np.cumsum([0, *(c[-1] for c in counts)])
        self.slots = [c - 1 + b for c, b in zip(counts, base)]

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        levels = []
        while len(keys):
            at = (mixed(keys, len(levels)) % np.uint64(2 * len(keys))).astype(np.int64)
            hits = np.bincount(at, minlength=2 * len(keys))
            levels.append(hits == 1)
            keys = keys[hits[at] > 1]
        return cls(levels)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 for some of the keys that the index wasn't built from."""
        found = np.full(len(keys), -1, np.int64)
        for seed, (bits, slots) in enumerate(zip(self.levels, self.slots)):
            at = (mixed(keys, seed) % np.uint64(len(bits))).astype(np.int64)
            new = (found < 0) & bits[at]
            found[new] = slots[at[new]]
        return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1 << 20) >> np.uint64(32)).astype("<u4")


class WordCache:
    """Encodes whole texts with a tokenizer that is asked once per distinct word.

    The tokenizer's split pattern always cuts before a space unless there is white
    space on both sides of it (or the text ends there), so a text without such
    places can be encoded word by word, each word with its leading space. Other
    texts go to the tokenizer whole. The cache is emptied when full.
    """

    _INSEPARABLE = re.compile(r" (?:(?<=\s )\s|(?<=\s )\Z)")

    def __init__(self, tokenizer_json: str, dtype: str, most: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.dtype, self.most, self.known = dtype, most, {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        split, whole = [], {}
        for k, text in enumerate(texts):
            if self._INSEPARABLE.search(text):
                whole[k] = text
                split.append([])
            else:
                first, *rest = text.split(" ")
                split.append([first, *[" " + word for word in rest]])
        if len(self.known) > self.most:
            self.known = {}
        new = list({w for words in split for w in words if w not in self.known})
        self.known.update(zip(new, self._ids(new)))
        out = [b"".join([self.known[w] for w in words]) for words in split]
        for k, ids in zip(whole, self._ids(list(whole.values()))):
            out[k] = ids
        return out


def _slices(batches: Iterator[pa.RecordBatch], most: int = 2_000_000) -> Iterator[tuple[list[int], list[str]]]:
    """Keys and texts, about ``most`` characters at a time."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            keys.append(key.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= most:
                yield keys, texts
                keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def _pack(keys: list[int], ids: list[bytes], part: int, width: int) -> pa.RecordBatch:
    """One shard of documents in order of their keys."""
    every = np.array(keys, np.int64)
    distinct, first, count = np.unique(every, return_index=True, return_counts=True)
    index = KeyIndex.build(distinct)
    slot = index.slot(distinct)
    prints, rows = np.empty(len(slot), "<u4"), np.empty((len(slot), 2), "<i8")
    prints[slot], rows[slot] = fingerprints(distinct), np.column_stack([first, first + count])
    ends = np.cumsum([len(x) // width for x in ids]).astype("<i8")
    row = {
        "first_key": keys[0],
        "last_key": keys[-1],
        "part": part,
        "n_ids": int(ends[-1]),
        "id_bytes": width,
        "keys": every.astype("<i8").tobytes(),
        "levels": [np.packbits(b).tobytes() + len(b).to_bytes(8, "little") for b in index.levels],
        "fingerprints": prints.tobytes(),
        "rows": rows.tobytes(),
        "ends": ends.tobytes(),
        "ids": b"".join(ids),
    }
    return pa.RecordBatch.from_pylist([row], _SHARD)


class Shard:
    """Keyed access to the documents of one stored row."""

    def __init__(self, row: dict):
        bits = [np.frombuffer(x[:-8], np.uint8) for x in row["levels"]]
        sizes = [int.from_bytes(x[-8:], "little") for x in row["levels"]]
        self.index = KeyIndex([np.unpackbits(b, count=n).astype(bool) for b, n in zip(bits, sizes)])
        self.prints = np.frombuffer(row["fingerprints"], "<u4")
        self.rows = np.frombuffer(row["rows"], "<i8").reshape(-1, 2)
        self.ends = np.concatenate([[0], np.frombuffer(row["ends"], "<i8")])
        self.ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
        self.keys = np.frombuffer(row["keys"], "<i8")

    def find(self, keys: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """``key, start in the shard, ids`` of each document that has one of the distinct keys."""
        slot = self.index.slot(keys)
        known = slot >= 0
        known[known] = self.prints[slot[known]] == fingerprints(keys[known])
        for key, (first, last) in zip(keys[known], self.rows[slot[known]]):
            for r in range(first, last):
                yield int(key), int(self.ends[r]), self.ids[self.ends[r] : self.ends[r + 1]]


def write_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    shard_ids: int = 4_000_000,
) -> None:
    """Encode every document, end it with ``end_id`` and write the shards in order of keys.

    A null text is empty and has the end id alone. Documents that share a key are
    all kept, in order of their texts. A document without a key can't be looked up
    and is left out. An empty table makes an empty store. A shard ends after the
    document with which it reaches ``shard_ids``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(tokenizer_json, "<u4")
        width = 2 if cache.tokenizer.get_vocab_size() <= 1 << 16 else 4
        cache.dtype = f"<u{width}"
        end, part = end_id.to_bytes(width, "little"), 0
        keys, ids, size = [], [], 0
        for some_keys, texts in _slices(batches):
            for key, found in zip(some_keys, cache.encode(texts)):
                keys.append(key)
                ids.append(found + end)
                size += len(ids[-1]) // width
                if size >= shard_ids:
                    yield _pack(keys, ids, part, width)
                    keys, ids, size, part = [], [], 0, part + 1
        if keys:
            yield _pack(keys, ids, part, width)

    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("body")).where("key is not null")
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "body")
    ordered.mapInArrow(encode, _SHARD_SQL).write.option("compression", "zstd").parquet(path)


def read_store(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """``key, start, n_ids, ids_crc32`` and the ids of all documents, or of those with the given keys.

    ``start`` counts the ids of all documents before. With keys given, only the
    shards whose range holds one of them are read.
    """
    ship_package(spark)
    shards = spark.read.schema(_SHARD_SQL).parquet(path)
    before = Window.orderBy("first_key", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("first_key", "part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start"))
    wanted = None if keys is None else np.array(sorted(set(keys)), np.int64)
    if wanted is not None:
        inside = F.lit(False)
        for key in wanted.tolist():
            inside |= F.lit(key).between(F.col("first_key"), F.col("last_key"))
        shards = shards.where(inside)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                found = list(shard.find(np.unique(shard.keys) if wanted is None else wanted))
                for i in range(0, len(found), 1000):
                    some = [(k, s, x.astype("<u4").tobytes()) for k, s, x in found[i : i + 1000]]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "first_key": [row["first_key"]] * len(some),
                            "part": [row["part"]] * len(some),
                            "key": [k for k, _, _ in some],
                            "start": [s for _, s, _ in some],
                            "n_ids": [len(x) // 4 for _, _, x in some],
                            "ids_crc32": [zlib.crc32(x) for _, _, x in some],
                            "ids": pa.array([x for _, _, x in some], pa.binary()),
                        }
                    )

    schema = "first_key long, part long, key long, start long, n_ids long, ids_crc32 long, ids binary"
    return (
        shards.mapInArrow(decode, schema)
        .join(starts, ["first_key", "part"])
        .select("key", (F.col("start") + F.col("shard_start")).alias("start"), "n_ids", "ids_crc32", "ids")
    )


def token_store_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to a store and report what reading it back gives."""
    path = run_scratch(spark, "token-store")
    write_store(documents(spark, folder), path, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return read_store(spark, path).select(F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), "ids_crc32")
