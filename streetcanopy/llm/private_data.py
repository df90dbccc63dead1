"""Find personal data in texts: addresses, numbers and names of people.

Four strict patterns find e-mail and IP addresses, payment cards and international
phone numbers. Looser patterns propose further spans: addresses spelled with "at"
and "dot", national phone numbers, card numbers with a slip, names. No labelled
texts are needed to judge them. Small labelers look at the form of a span, at lists
of known prefixes and names, and at the words around it, and vote or abstain. How
far each can be trusted is estimated from their agreement over the whole corpus by
expectation-maximisation, and a classifier trained on the outcome decides from the
span and its surroundings.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.llm.tables import documents, stored
from streetcanopy.session import ship_package

KINDS = ("email", "ip", "card", "phone", "name")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANY_DIGIT = re.compile("[0-9]")

#: Domains that end real addresses more often than file names or code.
_ENDINGS = "com org net edu gov info io eu de fr es uk fi se ch at it nl".split()
#: First digits of payment cards.
_ISSUERS = ("34", "35", "36", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65")
#: Given names that are common in the languages of the corpus.
_GIVEN = (
    "Anna Anne Antonio Carlos Carmen Charles Christian Claire Daniel David Elizabeth Emma Francisco Hans Isabel James "
    "Jean Jennifer John Jose Juan Julia Karl Laura Linda Louise Lucia Luis Maria Marie Martin Mary Michael Miguel Nicolas "
    "Patricia Paul Peter Philippe Pierre Robert Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
).split()
_TITLES = "Mr Mrs Ms Dr Herr Frau Monsieur Madame Señor Señora".split()
#: Words beside personal data, and words beside numbers of other kinds.
_PERSONAL = set(
    "phone tel telephone call mobile cell fax text contact email mail reach write card visa mastercard payment dear "
    "telefon handy anruf kontakt karte appelez téléphone courriel carte llame teléfono correo tarjeta contacto".split()
)
_OTHER = set(
    "version license licence isbn issn order invoice item id no nr page pages part serial build sha token figure "
    "chapter section eq bestellung rechnung seite facture commande pedido factura página bytes rows total".split()
)

_SPELLED = re.compile(
    r"(?<![\w.+-])[A-Za-z0-9][\w.+-]{0,63}\x20?[(\[{\x20]at[)\]}\x20]\x20?[A-Za-z0-9-]{1,63}"
    r"(?:\x20?[(\[{\x20]dot[)\]}\x20]\x20?[A-Za-z0-9-]{1,63}|\.[A-Za-z]{2,10})+",
    re.I,
)
_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9](?:[\x20()./-]{0,2}+[0-9])++(?!\w)")
_NAME = re.compile(rf"\b(?:{'|'.join(_TITLES + _GIVEN)})\b\.?\x20[A-ZÀ-Þ][a-zß-ÿ]+(?:[\x20-][A-ZÀ-Þ][a-zß-ÿ]+)?")
_WORD = re.compile(r"[^\W\d_]+")
_DATE = re.compile(r"(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d")

N_LABELERS = 6
_BUCKETS = 512


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from the sign in the middle, so that long runs are read once."""
    free = 0
    for m in _DOMAIN.finditer(text):
        at = m.start()
        free = max(free, text.rfind("@", free, at) + 1)
        start = free + len(text[free:at].rstrip(_LOCAL))
        if start < at:
            yield start, m.end()
            free = m.end()


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of the strict patterns, by kind and then by start."""
    found = [(0, *span) for span in _emails(text)] if "@" in text else []
    if not _ANY_DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append((2, m.start(), m.end()))
    if "+" in text:
        found += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def proposed_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of the looser patterns that touch none already taken."""
    loose = [(0, m.start(), m.end()) for m in _SPELLED.finditer(text)]
    for m in _NUMBER.finditer(text) if _ANY_DIGIT.search(text) else ():
        if 7 <= (n := len(_digits(m[0]))) <= 19:
            loose.append((2 if n >= 13 else 3, m.start(), m.end()))
    loose += [(4, m.start(), m.end()) for m in _NAME.finditer(text)]
    edges = sorted((start, end) for _, start, end in taken)
    out: list[tuple[int, int, int]] = []
    k, free = 0, 0
    for kind, start, end in sorted(loose, key=lambda s: s[1]):
        while k < len(edges) and edges[k][1] <= start:
            k += 1
        if start >= free and (k == len(edges) or end <= edges[k][0]):
            out.append((kind, start, end))
            free = end
    return out


def votes(text: str, kind: int, start: int, end: int, strict: bool, beside: bool) -> tuple[int, ...]:
    """What each labeler says about a span: 1 for personal data, -1 against it, 0 for nothing."""
    span, digits = text[start:end], _digits(text[start:end])
    around = {w.lower() for w in _WORD.findall(text[max(0, start - 40) : start])[-5:] + _WORD.findall(text[end : end + 20])[:2]}
    if strict:
        form = 1
    elif kind == 2:
        form = 1 if passes_luhn(digits) else -1
    else:
        form = -1 if _DATE.fullmatch(span) or span.count(".") > 2 and kind == 3 else 0
    if kind == 0:
        known = 1 if re.split(r"\W+", span.lower())[-1] in _ENDINGS else -1
    elif kind == 1:
        known = -1 if span.startswith(("0.", "10.", "127.", "192.168.", "255.")) else 0
    elif kind == 2:
        known = 1 if digits.startswith(_ISSUERS) else -1
    elif kind == 3:
        known = 1 if digits[0] in "01" or span[0] in "+(" else 0
    else:
        known = 1 if span.split()[0] in _GIVEN or any(w in _GIVEN for w in span.split()) else 0
    grouped = re.split(r"\D+", span.strip("+()"))
    written = 1 if kind in (2, 3) and len(grouped) in (3, 4, 5) and all(2 <= len(g) <= 4 for g in grouped[1:]) else 0
    if kind in (2, 3) and len(set(digits)) <= 2:
        written = -1
    return form, known, written, int(bool(around & _PERSONAL)), -int(bool(around & _OTHER)), int(beside)


def features(text: str, kind: int, start: int, end: int) -> list[int]:
    """Buckets of what the classifier sees: the shape of the span and the words beside it."""
    span, digits = text[start:end], _digits(text[start:end])
    before, after = _WORD.findall(text[max(0, start - 40) : start])[-2:], _WORD.findall(text[end : end + 20])[:1]
    seen = [f"kind {kind}", f"digits {kind} {len(digits)}", f"groups {kind} {len(re.findall('[0-9]+', span))}", f"first {kind} {span[0]}"]
    seen += [f"luhn {passes_luhn(digits)}"] * (kind == 2) + [f"ending {span.lower()[-3:]}"] * (kind == 0)
    seen += [f"word {w.lower()}" for w in before + after if w.lower() in _PERSONAL | _OTHER]
    return sorted({zlib.crc32(s.encode()) % _BUCKETS for s in seen})


def estimate(counts: np.ndarray, kinds: np.ndarray, said: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that spans with the same votes are personal data.

    ``said`` has one row per pattern of votes and ``counts`` how many spans have it.
    Every labeler gets its own rates of being right and wrong. They start from, and
    are held by a few imagined spans to, the view that it is right more often.
    """
    heard = np.stack([said == v for v in (-1, 0, 1)], -1).astype(float)
    imagined = np.array([[4.0, 5.0, 1.0], [1.0, 5.0, 4.0]])
    rates = np.repeat((imagined / 10)[:, None], said.shape[1], 1)
    share = np.full(len(KINDS), 0.5)
    for _ in range(rounds):
        log = np.einsum("pvk,cvk->pc", heard, np.log(rates)) + np.log(np.stack([1 - share[kinds], share[kinds]], 1))
        good = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
        weight = np.stack([1 - good, good]) * counts
        rates = np.einsum("cp,pvk->cvk", weight, heard) + 2 * imagined[:, None]
        rates /= rates.sum(-1, keepdims=True)
        of_kind = np.bincount(kinds, counts, len(KINDS))
        share = (np.bincount(kinds, weight[1], len(KINDS)) + 5) / (of_kind + 10)
    return good


def fit_classifier(seen: list[list[int]], good: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method."""
    x = np.zeros((len(seen), _BUCKETS + 1))
    x[:, -1] = 1
    for row, buckets in zip(x, seen):
        row[buckets] = 1
    w = np.zeros(_BUCKETS + 1)
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + strength * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (good - p) - strength * w)
    return w


_SPAN = "struct<kind: int, start: int, stop: int, strict: boolean, said: array<int>, seen: array<int>>"


def _spans(text: str) -> tuple[list[tuple[int, int, int]], list[dict]]:
    base = base_spans(text)
    every = sorted([(*s, True) for s in base] + [(*s, False) for s in proposed_spans(text, base)], key=lambda s: (s[1], s[0]))
    out = []
    for k, (kind, start, end, strict) in enumerate(every):
        beside = any(o[3] and abs(o[1] - start) < 120 for o in every[max(0, k - 1) : k] + every[k + 1 : k + 2])
        said = votes(text, kind, start, end, strict, beside)
        out.append(dict(kind=kind, start=start, stop=end, strict=strict, said=list(said), seen=features(text, kind, start, end)))
    return base, out


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def scan_private_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 10_000, least: float = 0.5
) -> DataFrame:
    """``id, n_email, n_ip, n_card, n_phone, base_sha256, spans``, one row per document.

    The counts and the digest are those of the strict patterns; ``spans`` adds the
    proposed spans that the classifier gives a probability of ``least`` or more.
    Places are code points, ends exclusive. Votes are counted over all spans of the
    corpus; the classifier is fitted on at most ``sample`` of them, picked by checksum.

    A null or empty text has no spans, repeated rows are scanned alike, a null
    identifier is passed on, further columns are ignored, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("body"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("body"):
                base, spans = _spans(text.as_py() or "")
                kinds = [kind for kind, _, _ in base]
                out.append((*map(kinds.count, range(4)), hashlib.sha256(_listed(base).encode()).hexdigest(), spans))
            if out:
                types = [pa.int64()] * 4 + [pa.string(), _ARROW_SPANS]
                columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                names = ["id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "found"]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names)

    found = stored(rows.mapInArrow(scan, f"id {id_type}, {counted}, found array<{_SPAN}>"), "private-data")
    weights = _learn(found, sample)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [""] * batch.num_rows
            for k in np.flatnonzero(pc.greater(pc.list_value_length(batch.column("found")), 0).to_numpy(zero_copy_only=False)):
                spans = batch.column("found")[k].as_py()
                good = [s for s in spans if s["strict"] or weights[s["seen"]].sum() + weights[-1] >= edge]
                texts[k] = _listed(sorted((s["kind"], s["start"], s["stop"]) for s in good))
            kept = batch.drop_columns(["found"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(texts, pa.string())], [*kept.schema.names, "spans"])

    edge = float(np.log(least / (1 - least)))
    return found.mapInArrow(decide, f"id {id_type}, {counted}, spans string").withColumnRenamed("id", id_col)


_ARROW_SPANS = pa.list_(
    pa.struct(
        [("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()), ("strict", pa.bool_())]
        + [("said", pa.list_(pa.int32())), ("seen", pa.list_(pa.int32()))]
    )
)


def _learn(found: DataFrame, sample: int) -> np.ndarray:
    """Weights of the span classifier. The votes have 3**6 patterns a kind at most."""
    spans = found.select("id", F.inline("found"))
    patterns = spans.groupBy("kind", "said").count().collect()
    if not patterns:
        return np.zeros(_BUCKETS + 1)
    kinds, said = np.array([r["kind"] for r in patterns]), np.array([r["said"] for r in patterns])
    good = estimate(np.array([r["count"] for r in patterns], float), kinds, said)
    chance = {(r["kind"], *r["said"]): g for r, g in zip(patterns, good)}
    order = F.xxhash64("id", "start", "kind")
    some = spans.select(order.alias("order"), "kind", "said", "seen").orderBy("order").limit(sample).collect()
    return fit_classifier([r["seen"] for r in some], np.array([chance[r["kind"], *r["said"]] for r in some]))


def private_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return scan_private_data(documents(spark, folder))
