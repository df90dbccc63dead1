"""Group spelling variants: link each word to a far more frequent word one edit away.

The words form an automaton whose paths are the vocabulary. Composed with a machine
that makes one edit, and with itself, it accepts just the pairs of words that differ
by one code point. The composition is cut by its start states. Two words one edit
apart agree before or after the middle, so each word goes to the parts of its first
and of its second half. A part is a minimal automaton of what remains of its words,
and its pairs are listed by walking both copies side by side. Parts that hold too
many words are cut again, down to a single place in the word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.llm.letter_runs import latin, letter_runs, slices
from streetcanopy.llm.tables import documents, stored
from streetcanopy.session import ship_package

_PART = ["m", "lo", "hi", "fixed"]
_SHORT = 64


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


_CRC = _crc_table()


def joint_crc32(heads: list[bytes], words: list[bytes], owner: np.ndarray, word: np.ndarray) -> np.ndarray:
    """CRC-32 of ``heads[owner] + words[word]`` for many pairs, from the checksums of both parts.

    Following bytes move a checksum on by their number alone, so it is moved once for
    each text and length. Long words are rare and are summed directly.
    """
    moved = np.zeros((_SHORT + 1, len(heads)), np.uint32)
    moved[0] = [zlib.crc32(h) for h in heads]
    for k in range(_SHORT):
        moved[k + 1] = (moved[k] >> 8) ^ _CRC[moved[k] & 255]
    sums = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    length = np.fromiter(map(len, words), np.int64, len(words))[word]
    out = moved[np.minimum(length, _SHORT), owner] ^ sums[word]
    for k in np.flatnonzero(length > _SHORT):
        out[k] = zlib.crc32(heads[owner[k]] + words[word[k]])
    return out


def word_counts(docs: DataFrame, typo_every: int | None = None) -> DataFrame:
    """Partial counts ``word, n`` of ``docs(id, body)``: runs of Latin letters, A-Z in lower case.

    With ``typo_every``, about one in so many words of a text loses a letter, chosen by
    the checksum of ``<id>:<word>``. That gives a corpus known misspellings.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "body"):
            owner, word, found = letter_runs(part.column("body"), latin)
            if typo_every and len(word):
                heads = [f"{i}:".encode() for i in pc.fill_null(part.column("id"), "").to_pylist()]
                sums = joint_crc32(heads, found.cast(pa.binary()).to_pylist(), owner, word)
                hit = sums % typo_every == 0
                texts = found.take(pa.array(word[hit])).to_pylist()
                cut = [t[: h % len(t)] + t[h % len(t) + 1 :] for t, h in zip(texts, sums[hit].tolist())]
                yield pa.RecordBatch.from_pydict({"word": pa.array(cut, pa.string()), "n": np.ones(len(cut), np.int64)})
                word = word[~hit]
            times = np.bincount(word, minlength=len(found))
            yield pa.RecordBatch.from_pydict({"word": found, "n": times}).filter(pa.array(times > 0))

    return docs.mapInArrow(count, "word string, n long")


class Automaton:
    """Minimal acyclic automaton of sets of equally long words; equal endings share their states.

    A state maps each letter to the next state and to the number of words that come
    before those through it, so a path also gives the word's place in sorted order.
    """

    def __init__(self) -> None:
        self.states: list[dict[str, tuple[int, int]]] = [{}]
        self.sizes = [1]
        self.known: dict[tuple, int] = {(): 0}

    def _state(self, edges: list[tuple[str, int]]) -> int:
        key = tuple(edges)
        if key not in self.known:
            before, out = 0, {}
            for letter, to in edges:
                out[letter] = (to, before)
                before += self.sizes[to]
            self.known[key] = len(self.states)
            self.states.append(out)
            self.sizes.append(before)
        return self.known[key]

    def add(self, words: list[str]) -> int:
        """Start state for sorted, distinct words of one length."""
        open_states: list[list[tuple[str, int]]] = [[]]
        last = ""
        for word in [*words, None]:
            same = 0
            while word and same < len(last) and word[same] == last[same]:
                same += 1
            while len(open_states) > same + 1:
                to = self._state(open_states.pop())
                open_states[-1].append((last[len(open_states) - 1], to))
            if word is not None:
                open_states += [[] for _ in range(len(word) - same)]
                last = word
        return self._state(open_states[0])

    def shared(self, p: int, q: int, i: int, j: int) -> Iterator[tuple[int, int]]:
        """Places of the endings that two states have in common."""
        todo = [(p, q, i, j)]
        while todo:
            p, q, i, j = todo.pop()
            if p == q:
                yield from zip(range(i, i + self.sizes[p]), range(j, j + self.sizes[p]))
                continue
            others = self.states[q]
            for letter, (to, before) in self.states[p].items():
                if letter in others:
                    other, skipped = others[letter]
                    todo.append((to, other, i + before, j + skipped))

    def replaced(self, start: int) -> Iterator[tuple[int, int]]:
        """Pairs of words that differ in one letter, each once."""
        todo = [(start, 0)]
        while todo:
            state, i = todo.pop()
            edges = list(self.states[state].values())
            for (p, before), (q, skipped) in combinations(edges, 2):
                yield from self.shared(p, q, i + before, i + skipped)
            todo += [(to, i + before) for to, before in edges if self.sizes[to] > 1]

    def inserted(self, start: int, longer: int, at_end: bool) -> Iterator[tuple[int, int]]:
        """Pairs of a word and one with a letter more, each once, at the last place that gives it."""
        todo = [(start, longer, 0, 0)]
        while todo:
            state, other, i, j = todo.pop()
            edges, others = self.states[state], self.states[other]
            for added, (q, skipped) in others.items():
                if not edges and at_end:
                    yield i, j + skipped
                after = self.states[q]
                for letter, (p, before) in edges.items():
                    if letter == added:
                        todo.append((p, q, i + before, j + skipped))
                    elif letter in after:
                        to, more = after[letter]
                        yield from self.shared(p, to, i + before, j + skipped + more)


def _near(rows: list[tuple]) -> Iterator[tuple[str, int, int, str]]:
    """For each word of a part that has near words there: how many, and the most frequent one."""
    at_end = rows[0][1] == rows[0][0] + 1
    short, longer = ([(r[5], r[6], r[7]) for r in rows if r[4] == side] for side in (False, True))
    if len(short) + bool(longer) < 2:
        return
    automaton = Automaton()
    start = automaton.add([r[0] for r in short])
    links = [(short[i], short[j]) for i, j in automaton.replaced(start)]
    if longer:
        links += [(short[i], longer[j]) for i, j in automaton.inserted(start, automaton.add([r[0] for r in longer]), at_end)]
    found: dict[str, list] = {}
    for a, b in links:
        for (_, word, _), (_, other, n) in ((a, b), (b, a)):
            best = found.setdefault(word, [0, 0, ""])
            best[0] += 1
            if n > best[1] or n == best[1] and other < best[2]:
                best[1:] = n, other
    for word, (count, n, other) in found.items():
        yield word, count, n, other


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List near words for rows sorted by part, one part at a time."""
    columns = ["m", "hi", "lo", "fixed", "longer", "middle", "word", "n"]
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
    out: list[tuple] = []

    def batch() -> pa.RecordBatch:
        names, types = ["word", "near", "near_n", "form"], [pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    for _, part in groupby(rows, key=lambda row: row[:4]):
        out += _near(list(part))
        if len(out) > 50_000:
            yield batch()
            out = []
    if out:
        yield batch()


def _cut(parts: DataFrame) -> DataFrame:
    """Halve the places at which the words of each part may differ."""
    middle = F.floor((F.col("lo") + F.col("hi")) / 2).cast("int")
    halves = F.array(F.struct("lo", middle.alias("hi")), F.struct(middle.alias("lo"), "hi"))
    kept = ["word", "n", "m", "longer"]
    return _with_keys(parts.select(*kept, F.inline(halves)), kept)


def _with_keys(parts: DataFrame, kept: list[str]) -> DataFrame:
    """Add what the words of a part share, before and after the places ``lo`` to ``hi``, and the rest."""
    open_end = F.col("hi") > F.col("m")
    width = F.when(open_end, F.length("word")).otherwise(F.col("hi") - F.col("lo") + F.col("longer").cast("int"))
    before, after = F.substring("word", F.lit(1), F.col("lo")), F.substring("word", F.col("lo") + width + 1, F.length("word"))
    middle = F.substring("word", F.col("lo") + 1, width)
    return parts.select(*kept, "lo", "hi", F.concat(before, after).alias("fixed"), middle.alias("middle"))


def near_words(words: DataFrame, least_length: int = 6, most: int = 50_000) -> DataFrame:
    """``word, near, near_n, form`` of ``words(word, n)``: number of near words and the most frequent.

    Of equally frequent ones the first in code-point order counts. Words are distinct
    and have ``least_length`` code points at least. No part holds more than ``most``
    words unless they differ at a single place.
    """
    ship_package(words.sparkSession)
    size = F.length("word")
    roles = F.array(F.struct(size.alias("m"), F.lit(False).alias("longer")), F.struct((size - 1).alias("m"), F.lit(True).alias("longer")))
    whole = words.select("word", "n", F.inline(roles)).where(F.col("m") >= least_length)
    parts = _cut(whole.withColumns({"lo": F.lit(0), "hi": F.col("m") + 1}))
    while True:
        crowded = parts.where("hi - lo > 1").groupBy(*_PART).count().where(F.col("count") > most).select(*_PART)
        if crowded.isEmpty():
            break
        crowded = stored(crowded, "crowded-parts")
        parts = stored(parts.join(crowded, _PART, "left_anti").unionByName(_cut(parts.join(crowded, _PART, "left_semi"))), "word-parts")
    dealt = parts.repartition(*_PART).sortWithinPartitions(*_PART, "longer", "middle")
    found = dealt.mapInArrow(_near_words, "word string, near long, near_n long, form string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "form"))
    best = found.groupBy("word").agg(F.sum("near").alias("near"), best.alias("best"))
    return best.select("word", "near", (-F.col("best.less")).alias("near_n"), F.col("best.form").alias("form"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` of ``forms(word, form)``: where the chain of forms ends.

    Each round doubles the steps taken. A form is several times as frequent as its
    word, so chains are short and have no circles.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        further = reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        reached = stored(further, "word-roots")


def group_variants(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_count: int = 5,
    least_length: int = 6,
    ratio: int = 5,
    typo_every: int | None = None,
    most: int = 50_000,
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of the corpus.

    Near words differ by one code point put in, left out or replaced. The form is the
    most frequent near word if it is at least ``ratio`` times as frequent as the word,
    else null. The root is the last form reached from the word, or the word itself.
    Null and empty texts have no words, repeated rows count each time, further columns
    are ignored, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("body"))
    counts = word_counts(rows, typo_every).where(F.length("word") >= least_length)
    words = stored(counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count), "words")
    is_form = F.col("near_n") >= ratio * F.col("n")
    linked = words.join(near_words(words, least_length, most), "word", "left").select(
        "word",
        "n",
        F.coalesce("near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    linked = stored(linked, "near-words")
    roots = last_forms(linked.where("form is not null"))
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents, one in 199 of which loses a letter first."""
    return group_variants(documents(spark, folder), typo_every=199)
