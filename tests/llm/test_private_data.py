"""Personal data: strict patterns against plain regular expressions, the others on made-up sentences."""

from __future__ import annotations

import hashlib
import random
import re

from streetcanopy.llm.private_data import base_spans, passes_luhn, private_data_job, scan_private_data

KINDS = ("email", "ip", "card", "phone")
PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = (
                True,
                kind == 1 and all(int(p) <= 255 for p in m[0].split(".")),
                16 <= len(digits) <= 19 and passes_luhn(digits),
                8 <= len(digits) <= 15,
            )
            if good[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_strict_patterns_equal_plain_ones():
    pick = random.Random(3)
    for _ in range(20_000):
        text = "".join(pick.choices(["1", "25", "0", "4111", "a", "b.c", ".", "@", "-", " ", "+", "(", "é", "%"], k=pick.randint(1, 25)))
        assert base_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 500_000, "1" * 500_000, "1." * 300_000, "a@" * 300_000, "+1 " * 200_000, "a@b " * 100_000):
        assert len(base_spans(text)) <= 200_000


def sentences() -> list[tuple[int, str, str | None]]:
    """Made-up contact lines and look-alikes, each with the part that is personal."""
    pick, rows = random.Random(8), []

    def number(*groups: int) -> list[str]:
        return ["".join(pick.choices("23456789", k=g)) for g in groups]

    for k in range(100):
        a, b, c = number(3, 3, 4)
        rows += [
            (f"please call ({a}) {b}-{c} today", f"({a}) {b}-{c}"),
            (f"write an email to user{a} at mail dot com soon", f"user{a} at mail dot com"),
            (f"or reach +49 30 {c}{b} and a{a}@example.com", f"+49 30 {c}{b}"),
            (f"order {a}{b}{c} has shipped", None),
            (f"version 2019-03-{k % 20 + 10} of the text", None),
            (f"invoice no {a}{c} total", None),
            ("nothing to see here", None),
        ]
    return [(k, *row) for k, row in enumerate(rows)]


def test_votes_find_further_personal_data(spark):
    rows = sentences()
    docs = spark.createDataFrame([(k, t, "x") for k, t, _ in rows], "doc_id long, text string, kind string")
    spans = {r["doc_id"]: r["spans"] for r in scan_private_data(docs).collect()}
    right = 0
    for k, text, personal in rows:
        found = [text[int(s.split(":")[1]) : int(s.split(":")[2])] for s in spans[k].split(",") if s]
        right += personal in found if personal else not found
    assert right >= 0.95 * len(rows)


def test_odd_rows(spark, corpus, rows, nothing):
    found = scan_private_data(corpus)
    assert found.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    assert found.count() == len(rows)
    assert scan_private_data(nothing).count() == 0


def test_stored_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    found = {r["doc_id"]: r for r in private_data_job(spark, small).collect()}
    assert len(found) == len(docs)
    for doc_id, text in docs:
        base = plain_spans(text or "")
        listed = [f"{KINDS[k]}:{s}:{e}" for k, s, e in base]
        row = found[doc_id]
        assert tuple(row[f"n_{kind}"] for kind in KINDS) == tuple(sum(b[0] == k for b in base) for k in range(4))
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row["spans"].split(",")) | {""}
