"""Small corpora with nulls, repeats, ties and clashing column names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame

_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, id string, digest int, size int, body string, "
    "bucket int, run int, words int"
)
_SYLLABLES = {
    "en": "the and ing tion er ou th st ly wh ed of".split(),
    "de": "sch ein ung keit und der ß ö ich te ver pf".split(),
    "fr": "eau eux ment ç é è que les ou oi tion ai".split(),
}


def prose(seed: int, n: int, lang: str = "en") -> str:
    """Invented words in sentences, the same for the same seed."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(_SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(n)]
    return " ".join(w + ".\n" * (k % 11 == 10) for k, w in enumerate(words))


def frame(spark, rows: list[tuple]) -> DataFrame:
    """Documents from ``(doc_id, text, lang, source)``, with columns whose names operators use inside."""
    clash = ("x", 1, 2, "y", 3, 4, 5)
    return spark.createDataFrame([(*r, len(r[1] or ""), *clash) for r in rows], _SCHEMA)


def odd_rows() -> list[tuple]:
    """Copies, near copies, a shared passage, and texts that are null, empty, short or without spaces."""
    base, passage = prose(1, 200), prose(2, 60)
    near = base.replace(base.split()[50], "changed", 1)
    texts = [base, near, base, base.upper(), None, "", " \n\t ", "one", "é" * 3000, "a b " * 400]
    texts += [prose(10, 90) + " " + passage + " " + prose(11, 70), prose(12, 40) + " " + passage + " " + prose(13, 80)]
    texts += [prose(20 + k, 120, lang) for k in range(6) for lang in _SYLLABLES]
    rows = [(3 * k + 1, t, ([*_SYLLABLES][k % 3] if k >= 12 else "en") if k % 5 else None, f"s{k % 4}" if k % 7 else None) for k, t in enumerate(texts)]
    return rows + [rows[0], rows[5]]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return odd_rows()


@pytest.fixture(scope="session")
def corpus(spark, rows) -> DataFrame:
    return frame(spark, rows).cache()


@pytest.fixture(scope="session")
def nothing(spark) -> DataFrame:
    return frame(spark, [])
