"""Near words against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from streetcanopy.llm.spelling_variants import group_variants, spelling_variants_job


def changed(word: str) -> set[str]:
    """All results of leaving out or masking one place; near words share one."""
    return {word[:k] + "\0" + word[k + 1 :] for k in range(len(word))}


def are_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def recount(rows: list[tuple], typo_every: int | None = None) -> set[tuple]:
    count = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if typo_every and h % typo_every == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            count[run] += 1
    n = {w: k for w, k in count.items() if len(w) >= 6 and k >= 5}
    by_key: dict[str, set[str]] = {}
    for word in n:
        for key in changed(word) | {word} | {word[:k] + word[k + 1 :] for k in range(len(word))}:
            by_key.setdefault(key, set()).add(word)
    near = {w: set() for w in n}
    for words in by_key.values():
        for a in words:
            near[a] |= {b for b in words if b != a and are_near(a, b)}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[word] = best if best and n[best] >= 5 * n[word] else None
    out = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return out


def texts() -> list[tuple]:
    """Few letters, so that many words are near each other, and runs of one letter."""
    pick = random.Random(5)
    rows = [(k, " ".join("".join(pick.choices("abÀ", k=pick.randint(5, 8))) for _ in range(400))) for k in range(40)]
    rows += [(100, "Letters " * 200 + "leters " * 30 + "lettors " * 6 + "leter " * 5 + "lettersx" * 1)]
    rows += [(101, ("é" * 3000 + " ") * 30 + ("é" * 2999 + " ") * 5 + ("x" * 90 + " ") * 5), (102, None), (103, ""), (None, "aaaaaa aaaaab")]
    return rows + rows[:2]


@pytest.mark.parametrize(("most", "typo_every"), [(50_000, 7), (20, None)])
def test_equals_all_pairs(spark, most, typo_every):
    rows = [r for r in texts() if r[0] is not None or typo_every is None]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string")
    found = [tuple(r) for r in group_variants(docs, typo_every=typo_every, most=most).collect()]
    assert len(found) == len(set(found))
    assert set(found) == recount(rows, typo_every)


def test_empty_table(spark):
    assert group_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_documents(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    found = spelling_variants_job(spark, small)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == recount(rows, 199)
