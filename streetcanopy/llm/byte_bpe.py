"""Byte-level BPE as Spark expressions.

Texts are cut into words by the tokenizer's split pattern. Each task numbers the
distinct words as it meets them; only new words are encoded, by a fold over their
bytes that merges the neighbouring pair of lowest rank until no pair has a rank.
Ranks come from a literal map in the plan, so encoding shuffles and joins nothing.
Decoding looks up the bytes of every id and concatenates them.

Bytes travel as characters of Latin-1, which has one for each: Spark can then
join, compare and look them up as strings.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.llm.hashing import text_slices
from streetcanopy.llm.tables import documents
from streetcanopy.session import ship_package

#: Contractions, letters, digits, other signs with a space before them, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CELLS = 8192
_NONE = (1 << 31) - 1
_REST = 1 << 30


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from a file of base64 tokens and numbers."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def _literal(value: object, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def rank_lookup(ranks: dict[bytes, int]):
    """A function from a column of Latin-1 text to its rank, or to a number above all ranks.

    Spark looks through a map key by key, so the literal is an array of small maps
    picked by checksum.
    """
    cells = defaultdict(dict)
    for token, rank in ranks.items():
        text = token.decode("latin-1")
        cells[zlib.crc32(text.encode()) % _CELLS][text] = rank
    table = _literal([cells[k] for k in range(_CELLS)], "array<map<string,int>>")
    return lambda text: F.coalesce(F.get(table, (F.crc32(text.cast("binary")) % _CELLS).cast("int"))[text], F.lit(_NONE))


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def encode_word(word: Column, rank) -> Column:
    """Ids of one word given as Latin-1 text.

    The fold carries the parts and the rank of each with its right neighbour. Every
    step merges the leftmost pair of lowest rank and looks up the pairs it forms.
    """
    state = lambda parts, ranks: F.struct(parts.alias("parts"), ranks.alias("ranks"))
    pair = lambda parts, k: rank(F.concat(F.get(parts, k), F.get(parts, k + 1)))

    def merge(parts: Column, ranks: Column, at: Column) -> Column:
        """Join the parts ``at`` and ``at + 1``, counted from 1; a pair past the end has no rank."""
        joined = F.concat(F.slice(parts, 1, at - 1), F.array(F.concat(F.get(parts, at - 1), F.get(parts, at))), F.slice(parts, at + 2, _REST))
        first = F.greatest(at - 2, F.lit(0))
        fresh = lambda p: F.transform(F.sequence(first, at - 1), lambda k: pair(p, k))
        return _let(joined, lambda p: state(p, F.concat(F.slice(ranks, 1, first), fresh(p), F.slice(ranks, at + 2, _REST))))

    def step(s: Column, _: Column) -> Column:
        at = F.array_position(s["ranks"], F.array_min(s["ranks"])).cast("int")
        return F.when(F.array_min(s["ranks"]) == _NONE, s).otherwise(_let(at, lambda k: merge(s["parts"], s["ranks"], k)))

    letters = F.split(word, "")
    start = _let(letters, lambda p: state(p, F.transform(p, lambda _, k: pair(p, k))))
    folded = F.aggregate(F.sequence(F.lit(2), F.length(word)), start, step, lambda s: F.transform(s["parts"], rank))
    return _let(rank(word), lambda known: F.when(known != _NONE, F.array(known)).otherwise(folded))


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "ids", pattern: str = SPLIT) -> DataFrame:
    """All columns of ``docs`` and an array of ids; a null or empty text has none.

    Rows keep their order within a task, and the second pass relies on it: each
    block of texts says how many words were known before it, and names the new ones.
    The numbering starts again when a task has met ``most`` words, which bounds
    its memory.
    """
    ship_package(docs.sparkSession)
    most = 400_000
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(rest.alias("row"), F.col(text_col).alias("body"))
    row_type = rows.schema["row"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        find, number = regex.compile(pattern).findall, {}
        for kept, texts in text_slices(batches):
            if len(number) > most:
                number = {}
            known, at, ends = len(number), [], []
            for text in texts:
                at.extend([number.setdefault(w, len(number)) for w in find(text)])
                ends.append(len(at))
            new = [w.encode("utf-8", "surrogatepass").decode("latin-1") for w in list(number)[known:]]
            block = [pa.array([known]), pa.array([new], pa.list_(pa.string()))]
            block += [pa.array([np.array(x, np.int32).tobytes()], pa.binary()) for x in (at, ends)]
            block.append(pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept))
            yield pa.RecordBatch.from_arrays(block, ["known", "new", "at", "ends", "rows"])

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: list[bytes] = []
        for batch in batches:
            for k in range(batch.num_rows):
                known = batch["known"][k].as_py()
                table = table if known else []
                if known != len(table):
                    raise RuntimeError("blocks of words arrived out of order")
                new = batch["new"][k].values
                ids, cuts = new.flatten().to_numpy().astype("<i4").tobytes(), new.offsets.to_numpy() * 4
                cuts = cuts - cuts[0] if len(cuts) else cuts
                table.extend([ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())])
                at = np.frombuffer(batch["at"][k].as_py(), np.int32).tolist()
                ends = np.frombuffer(batch["ends"][k].as_py(), np.int32).tolist()
                found = [b"".join([table[w] for w in at[a:b]]) for a, b in zip([0, *ends[:-1]], ends)]
                offsets = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([batch["rows"][k].values, ids], ["row", "ids"])

    blocks = f"known long, new array<string>, at binary, ends binary, rows array<{row_type}>"
    rank = rank_lookup(ranks)
    encoded = rows.mapInArrow(split, blocks).withColumn("new", F.transform("new", lambda w: encode_word(w, rank)))
    found = encoded.mapInArrow(resolve, f"row {row_type}, ids array<int>")
    return found.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != ids_col], F.col("ids").alias(ids_col))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of ids stands for; ids without a token add none."""
    pieces = [""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.decode("latin-1")
    table = _literal(pieces, "array<string>")
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""), "ISO-8859-1")


def rank_file(tokenizer_dir: str | None = None) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"


def round_trip_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document, and report digests of both."""
    ranks = read_ranks(rank_file(tokenizer_dir))
    found = encode(documents(spark, folder).select("doc_id", "text"), ranks)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
