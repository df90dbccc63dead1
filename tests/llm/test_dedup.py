"""Deduplication compared with brute force over all pairs, suffixes and passages."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from streetcanopy.llm import exact_dedup, near_dedup, paragraph_dedup, substring_dedup
from streetcanopy.llm.components import components

_ASCII_LOWER = {a: a + 32 for a in range(65, 91)}


def _words(pick: random.Random, n: int) -> list[str]:
    """Made-up words."""
    return ["".join(pick.choices(["ba", "du", "ke", "li", "mo", "sa", "ti"], k=pick.randint(3, 5))) for _ in range(n)]


def _components(links: set[tuple], nodes) -> dict:
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_exact_groups_match_brute_force(corpus, rows):
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[(text or "").translate(_ASCII_LOWER)].append(doc)
    want = sorted(
        (d, max(g), len(g), d == max(g), hashlib.sha256(text.encode()).hexdigest()) for text, g in groups.items() for d in g
    )
    assert sorted(map(tuple, exact_dedup.copy_groups(corpus).collect())) == want


def test_exact_stage_keeps_one_text_of_each(corpus, rows):
    left = exact_dedup.drop_copies(corpus)
    assert left.columns == corpus.columns
    texts = {(r.text or "").translate(_ASCII_LOWER) for r in left.collect()}
    assert texts == {(t or "").translate(_ASCII_LOWER) for _, t, *_ in rows}


def test_exact_stage_keeps_unique_texts_of_null_and_repeated_identifiers(spark):
    rows = [(None, "a"), (None, "b"), (None, "c"), (None, "C"), (5, "A"), (6, "d"), (6, "e"), (7, "d"), (7, "f"), (7, "f")]
    left = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text.lower() for r in left) == list("abcdef")
    assert {(5, "A"), (None, "b"), (6, "e"), (7, "d"), (7, "f")} <= {tuple(r) for r in left}


def test_components_of_chain_star_and_pair(spark):
    links = {(k, k + 1) for k in range(40)} | {(100, 100 + k) for k in range(1, 30)} | {(201, 200)}
    got = {r.id: r.class_id for r in components(spark.createDataFrame(sorted(links), "a long, b long")).collect()}
    assert got == _components(links, {n for link in links for n in link})


def test_near_classes_match_brute_force(corpus, rows):
    sets = {}
    for doc, text, *_ in rows:
        words = (text or "").lower().split()
        sets[doc] = Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()
    links = set()
    for a in sets:
        for b in sets:
            shared = sum((sets[a] & sets[b]).values())
            if a < b and shared and shared >= 0.8 * (sum((sets[a] | sets[b]).values())):
                links.add((a, b))
    assert len(links) >= 3
    found = near_dedup.near_classes(corpus).collect()
    assert {r.doc_id: r.class_id for r in found} == _components(links, sets)
    assert len(found) == len(sets)


def test_similar_pair_is_found_in_a_crowd_of_less_similar_texts(spark):
    """Every set shares a bucket with all others; only two of them are similar, too far apart in order to be neighbours."""
    shared = list(range(85))
    sets = [(k, shared + [1000 * (k + 1) + n for n in range(15)]) for k in range(300)]
    for a, b in ((7, 211), (30, 31)):
        sets[b] = (b, sets[a][1][:-4] + [-1, -2, -3, -4 - b])
    sets = spark.createDataFrame(sets, "id long, shingles array<int>")
    members = sets.selectExpr("id", "explode(array(5L, 6L)) as bucket")
    assert {tuple(r) for r in near_dedup.similar_links(members, sets, 0.8, 1).collect()} == {(7, 211), (30, 31)}
    alone = spark.createDataFrame([], "id long, class_id long")
    found = near_dedup.crossing_links(members, sets, alone, 0.8, block=70)
    assert sorted(map(tuple, found.collect())) == [(7, 211), (30, 31)]


def test_links_between_similar_texts_grow_with_their_number(spark):
    """Every two of 120 sets are similar, and they share two buckets."""
    sets = spark.createDataFrame([(k, [*range(95), 1000 + k]) for k in range(120)], "id long, shingles array<int>")
    members = sets.selectExpr("id", "explode(array(5L, 6L)) as bucket")
    alone = spark.createDataFrame([], "id long, class_id long")
    for links in (near_dedup.crossing_links(members, sets, alone, 0.8), near_dedup.centred_links(members, sets, 0.8)):
        found = [tuple(r) for r in links.collect()]
        assert _components(found, range(120)) == dict.fromkeys(range(120), 0)
        assert len(found) < 2 * 120


def test_repeated_bytes_match_brute_force(corpus, rows):
    first, want = {}, {}
    for doc, text in sorted({(r[0], r[1] or "") for r in rows}):
        body = text.encode()
        gone = bytearray(len(body))
        for k in range(len(body) - 49):
            if first.setdefault(body[k : k + 50], doc) < doc:
                gone[k : k + 50] = b"\1" * 50
        want[doc] = bytes(b for b, g in zip(body, gone) if not g)
    found = substring_dedup.remove_repeats(corpus).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: bytes(r.rest) for r in found} == want
    assert all(r.n_bytes - sum(s.end - s.start for s in r.spans) == len(r.rest) for r in found)


def test_shared_passages_are_found_whole_and_other_texts_left(corpus, rows):
    """Every word of an exact passage of 50 words is in a range, and no document without one has a range."""
    first, need = {}, defaultdict(set)
    for doc, text in sorted({(r[0], r[1] or "") for r in rows}):
        words = text.lower().split()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), doc) < doc:
                need[doc] |= set(range(k, k + 50))
    found = defaultdict(set)
    for r in paragraph_dedup.repeated_passages(corpus).collect():
        assert r.keep_id < r.doc_id and not found[r.doc_id] & set(range(r.start - 1, r.end + 1))
        found[r.doc_id] |= set(range(r.start, r.end))
    assert found.keys() == need.keys()
    assert all(need[doc] <= found[doc] for doc in need)


def test_passages_with_changed_words_are_found_whole(spark):
    """Made-up passages of 50 to 80 words, each pasted into two texts, the second time with one to three words changed."""
    pick, texts, planted = random.Random(5), [], {}
    for k in range(300):
        passage, before = _words(pick, pick.randint(50, 80)), _words(pick, pick.randint(0, 60))
        edited = list(passage)
        for n in pick.sample(range(len(passage)), 1 + k % 3):
            edited[n] = f"changed{n}"
        texts.append((k, " ".join(_words(pick, 30) + passage + _words(pick, 30))))
        texts.append((1000 + k, " ".join(before + edited + _words(pick, 40))))
        planted[1000 + k] = (len(before), len(before) + len(passage))
    found = defaultdict(set)
    for r in paragraph_dedup.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect():
        found[r.doc_id] |= set(range(r.start, r.end))
    assert found.keys() <= planted.keys()
    assert len(found) >= 0.9 * len(planted), len(found)
    right = sum(len(found[d] & set(range(*planted[d]))) for d in planted)
    assert right >= 0.9 * sum(end - start for start, end in planted.values()), right
    assert sum(map(len, found.values())) - right <= 0.01 * right


def test_bands_reach_the_asked_recall():
    for similarity, recall in ((0.8, 0.99), (0.5, 0.95), (0.9, 0.999)):
        bands, rows = paragraph_dedup.tune_bands(similarity, recall)
        assert 1 - (1 - similarity**rows) ** bands >= recall


def test_empty_tables(nothing):
    assert exact_dedup.copy_groups(nothing).count() == 0
    assert near_dedup.near_classes(nothing).count() == 0
    assert substring_dedup.remove_repeats(nothing).count() == 0
    assert paragraph_dedup.repeated_passages(nothing).count() == 0
