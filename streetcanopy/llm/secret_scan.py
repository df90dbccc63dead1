"""Find secrets in texts: keys of known shape, and hard-to-guess values of credentials.

Three patterns find assignments, access keys and hexadecimal strings. Beyond
them, whatever is assigned to a credential name is priced by how many guesses an
attacker would need: a dynamic programme splits the value into words, dates,
repeats, keyboard walks and brute-force characters at the least total cost. Only
values that stay expensive are secrets, so ``password=password1`` isn't one.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.llm.tables import documents
from streetcanopy.session import ship_package

_NAMES = r"(?i:password|passwd|secret|token|api_?key)"
_KINDS = {
    "assign": (re.compile(rf"({_NAMES})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
}
_HEX = re.compile(r"[0-9a-f]{16,}")
_VALUE = re.compile(rf"{_NAMES}[\"']?\x20*[:=]\x20*[\"']?([^\s\"'<>,;]+)", re.A)
_HINTS = ("pass", "secret", "token", "api")

#: Rows of the usual keyboards, and the alphabet, along which people type.
_WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "azertyuiop", "abcdefghijklmnopqrstuvwxyz")
_STEPS = {pair for row in _WALKS for a, b in zip(row, row[1:]) for pair in (a + b, b + a)}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
_WORD = re.compile(r"[A-Za-z]?[a-z]{2,}|[A-Z]{3,}")
_VOWELS = re.compile(r"[aeiouyAEIOUY]")

#: Powers of ten an attacker tries for a word, for a date, and to reach the end of a run.
_WORD_COST, _DATE_COST, _RUN_COST = 4.5, 4.0, 1.5
HARD_TO_GUESS = 10.0


def _char_cost(c: str) -> float:
    sizes = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26))
    return math.log10(next((n for is_kind, n in sizes if is_kind(c)), 33))


def _run_ends(value: str, joined) -> list[int]:
    """For every start, the end of the longest run whose neighbours are ``joined``."""
    ends = [len(value)] * len(value)
    for i in range(len(value) - 2, -1, -1):
        ends[i] = ends[i + 1] if joined(value[i], value[i + 1]) else i + 1
    return ends


@lru_cache(maxsize=10_000)
def guess_cost(value: str) -> float:
    """Power of ten of the guesses needed, at the cheapest segmentation.

    Pronounceable runs of letters count as words. Time is linear in the length:
    from each place there is one longest word, date, repeat and walk, besides the
    single character.
    """
    repeats = _run_ends(value, lambda a, b: a == b)
    walks = _run_ends(value.lower(), lambda a, b: a + b in _STEPS)
    if len(walks) != len(value):
        walks = list(range(1, len(value) + 1))
    cost = [0.0] + [math.inf] * len(value)
    for i, c in enumerate(value):
        options = [(i + 1, _char_cost(c))]
        if repeats[i] - i >= 3:
            options.append((repeats[i], _char_cost(c) + math.log10(repeats[i] - i)))
        if walks[i] - i >= 3:
            options.append((walks[i], _RUN_COST + math.log10(walks[i] - i)))
        if date := _DATE.match(value, i):
            options.append((date.end(), _DATE_COST))
        word = _WORD.match(value, i, i + 20)
        if word and 5 * len(_VOWELS.findall(word[0])) >= len(word[0]):
            options.append((word.end(), _WORD_COST))
        for end, more in options:
            cost[end] = min(cost[end], cost[i] + more)
    return cost[-1]


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the three patterns, ordered by start and then by kind as listed."""
    found, low = [], text.lower()
    for order, (kind, (pattern, group, least)) in enumerate(_KINDS.items()):
        if "AKIA" in text if kind == "access" else any(h in low for h in _HINTS):
            found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    found += [(m.start(), 2, m.end(), "hex") for m in _HEX.finditer(text)]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def guessed_spans(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Credential values that are hard to guess and not wholly inside a span already taken."""
    low = text.lower()
    if not any(h in low for h in _HINTS):
        return []
    values = [(m.start(1), m.end(1), "value") for m in _VALUE.finditer(text) if guess_cost(m[1]) >= HARD_TO_GUESS]
    return [v for v in values if not any(s <= v[0] and v[1] <= e for s, e, _ in taken)]


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its spans, counted in code points, ends exclusive.

    A null or empty text has none. Repeated rows are scanned alike; a null
    identifier is passed on; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    id_type = rows.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = base_spans(text)
                kinds = [kind for _, _, kind in base]
                digest = hashlib.sha256(_listed(base).encode()).hexdigest()
                every = _listed(sorted(base + guessed_spans(text, base), key=lambda s: s[0]))
                out.append((*[kinds.count(k) for k in ("assign", "access", "hex")], digest, every))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 3 + [pa.string()] * 2)]
            if out:
                names = ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    schema = f"id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(documents(spark, folder))
