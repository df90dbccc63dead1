"""Distances between sources, against a plain recount."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from streetcanopy.llm.source_divergence import compare_sources, source_divergence_job


def far(a: int, b: int) -> int:
    return (a - b) ** 2 // (a + b)


def recount(rows: list[tuple], least_docs: int) -> set[tuple]:
    count, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        count[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = [s for la, s in count if la == lang]

        def shares(counts: Counter) -> dict:
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        p = {s: shares(count[lang, s]) for s in sources}
        q = shares(sum((count[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-far(p[s][t], q[t]), t) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, s, part, item, -value, k) for k, (value, item) in enumerate(items, 1)}
    return out


ROWS = [
    ("The oak, the ELM and the élan", "en", "a"),
    ("oak oak Oak über-elm", "en", "b"),
    ("elm birch birch élan élan", "en", "b"),
    ("pine pine oak 3.5 birch", "en", None),
    (None, "en", "c"),
    ("", "de", "a"),
    ("Linde Eiche Linde", "de", "b"),
    ("Linde Eiche", "de", "b"),
    ("the", None, "a"),
    ("the", None, "a"),
    ("a" * 70_000, None, "a"),
] + [(f"w{chr(97 + k)} w{chr(98 + k)} same", "en", "abc"[k % 3]) for k in range(20)]


@pytest.mark.parametrize("bits", [64, 3])
def test_equals_a_recount_also_when_words_share_digests(spark, bits):
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "text string, lang string, source string, digest int")
    found = [tuple(r) for r in compare_sources(docs, least_docs=2, digest_bits=bits).collect()]
    assert len(found) == len(set(found))
    assert set(found) == recount(ROWS, 2)


def test_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_stored_documents(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("text", "lang", "source").collect()
    found = source_divergence_job(spark, small)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in found.collect()} == recount([tuple(r) for r in rows], 10)
