"""Document quality by weak supervision.

Simple rules look at each text and vote good, bad or abstain. No rule is trusted
by itself: expectation-maximisation over the counts of vote patterns estimates
how often each rule votes which way on good and on bad documents, and a document
stays when its posterior probability of being good is at least one half. Two
base limits (too short, mostly repeated phrases) reject a document outright.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.llm.tables import documents, stored, words

GOOD, BAD, ABSTAIN = 1, -1, 0
PHRASE = 8
LEAST_AGAINST = 5.0


def _rate(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN).cast("tinyint")


def rule_votes() -> dict[str, Column]:
    """The rules, over the columns of ``text_features``."""
    mean = _rate("word_chars", "n_words")
    return {
        "length": _vote(F.col("n_words") >= 40, F.col("n_words") < 20),
        "phrases": _vote(F.col("n_repeat_words") == 0, _rate("n_repeat_words", "n_words") > 0.25),
        "lines": _vote(F.col("n_dup_lines") == 0, _rate("n_dup_lines", "n_lines") > 0.5),
        "symbols": _vote(_rate("n_symbols", "n_words") < 0.02, _rate("n_symbols", "n_words") > 0.1),
        "capitals": _vote(_rate("n_capitals", "word_chars") < 0.1, _rate("n_capitals", "word_chars") > 0.3),
        "shouting": _vote(_rate("n_exclaims", "n_words") < 0.05, _rate("n_exclaims", "n_words") > 0.3),
        "word_length": _vote(mean.between(3, 12), (mean < 2) | (mean > 25)),
    }


def _count(text: str, pattern: str) -> Column:
    return (F.size(F.split(F.col(text), pattern, -1)) - 1).cast("long")


def _pair_hashes(hashes: str, step: int) -> Column:
    """Hash of each element with the one ``step`` places on."""
    ahead = F.slice(F.col(hashes), F.lit(step + 1), F.greatest(F.size(hashes) - step, F.lit(0)))
    return F.zip_with(F.col(hashes), ahead, lambda a, b: F.xxhash64(a, b))


def text_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules read; a null text has no words.

    ``n_repeat_words`` counts words inside 8-word windows that occur at least
    twice in the text. Window hashes are built by doubling (2, 4, 8 words), and
    only texts with a repeated hash are sorted to find where the repeats lie.
    """
    spaces = r"[^ \t-\r]"
    df = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit(""))).withColumn("_words", words(F.col(text_col)))
    df = df.withColumn("_lines", F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(spaces)))
    df = df.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": _count("_text", r"[#*$%&|<>]"),
            "n_capitals": F.char_length(F.regexp_replace("_text", r"[^\p{Lu}]+", "")).cast("long"),
            "n_exclaims": _count("_text", "!"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hash": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    ).drop("_text", "_lines", "_words")
    for step in (1, 2, 4):
        df = df.withColumn("_hash", _pair_hashes("_hash", step))
    df = df.withColumn("_hash", F.slice("_hash", 1, F.greatest(F.col("n_words") - (PHRASE - 1), F.lit(0)).cast("int")))
    repeats = F.size(F.array_distinct("_hash")) < F.size("_hash")
    df = df.withColumn(
        "_at", F.when(repeats, F.sort_array(F.transform("_hash", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    ).drop("_hash")
    same = lambda k, x: F.coalesce(F.get(F.col("_at"), k)["h"] == x["h"], F.lit(False))
    df = df.withColumn("_at", F.filter("_at", lambda x, k: same(k - 1, x) | same(k + 1, x)))
    df = df.withColumn("_at", F.sort_array(F.transform("_at", lambda x: x["i"])))
    gap = lambda x, k: F.least(F.lit(PHRASE), F.coalesce(F.get(F.col("_at"), k + 1) - x, F.lit(PHRASE)))
    covered = F.aggregate(F.transform("_at", gap), F.lit(0), lambda total, x: total + x)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_at")


@dataclass(frozen=True)
class RuleModel:
    """Share of good documents, and per rule the log-odds that its votes add."""

    prior: float
    good_vote: dict[str, float]
    bad_vote: dict[str, float]

    def posterior(self) -> Column:
        """Probability that a document with these votes is good."""
        score = F.lit(math.log(self.prior / (1 - self.prior)))
        for rule in self.good_vote:
            vote = F.col(rule)
            score += F.when(vote == GOOD, self.good_vote[rule]).when(vote == BAD, self.bad_vote[rule]).otherwise(0.0)
        return 1 / (1 + F.exp(-score))


def fit_rules(votes: DataFrame, rules: list[str], rounds: int = 200, tolerance: float = 1e-6) -> RuleModel:
    """Expectation-maximisation over vote patterns.

    Spark counts the patterns over all documents; there are at most
    ``3 ** len(rules)`` of them whatever the number of documents, so the rounds
    themselves run over that small table of counts. For each rule they estimate
    how often it is right on good and on bad documents among those it votes on;
    abstaining says nothing. The rules are written so that good text seldom gets
    a bad vote: estimates may strengthen a bad vote beyond ``LEAST_AGAINST``, not
    weaken it, which keeps the two classes from drifting into any other split of
    the corpus. Add-one smoothing covers rules that never vote and empty tables.
    """
    counts = [(tuple(r[:-1]), r[-1]) for r in votes.groupBy(*rules).agg(F.count("*").alias("n")).collect()]
    good = {p: 0.2 if BAD in p else 0.95 for p, _ in counts}
    for _ in range(rounds):
        sure, total = sum(n * good[p] for p, n in counts), sum(n for _, n in counts)
        prior = (sure + 1) / (total + 2)
        ups, downs = {}, {}
        for k, rule in enumerate(rules):
            cast = [(p[k], n * good[p], n * (1 - good[p])) for p, n in counts if p[k] != ABSTAIN]
            right_on_good = (sum(g for v, g, _ in cast if v == GOOD) + 1) / (sum(g for _, g, _ in cast) + 2)
            right_on_bad = (sum(b for v, _, b in cast if v == BAD) + 1) / (sum(b for _, _, b in cast) + 2)
            ups[rule] = max(0.0, math.log(right_on_good / (1 - right_on_bad)))
            downs[rule] = min(-LEAST_AGAINST, math.log((1 - right_on_good) / right_on_bad))
        model, before = RuleModel(prior, ups, downs), good
        good = {}
        for p, _ in counts:
            odds = math.log(prior / (1 - prior))
            odds += sum({GOOD: ups[r], BAD: downs[r], ABSTAIN: 0.0}[v] for r, v in zip(rules, p))
            good[p] = 1 / (1 + math.exp(-odds))
        if all(abs(good[p] - before[p]) < tolerance for p in good):
            break
    return model


def _base_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its counts, votes, posterior and verdict.

    Null and empty texts have no words and fail the base limits. Repeated rows
    are judged alike. Columns of ``docs`` other than the two named are ignored.
    """
    rules = rule_votes()
    seen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    votes = stored(text_features(seen, "body").drop("body").withColumns(rules), "quality-votes")
    model = fit_rules(votes, list(rules))
    return votes.select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        _base_failed().alias("base_failed"),
        (~_base_failed() & (model.posterior() >= 0.5)).alias("kept"),
        model.posterior().alias("p_good"),
        *rules,
    )


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with all their columns.

    Documents are stored with their votes, so each text is examined once and no text
    is shuffled.
    """
    rules = rule_votes()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("body"))
    counted = text_features(rows, "body").drop("body").withColumns(rules)
    votes = stored(counted.select("row", _base_failed().alias("failed"), *rules), "voted-documents")
    model = fit_rules(votes, list(rules))
    return votes.where(~F.col("failed") & (model.posterior() >= 0.5)).select("row.*")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict for every document."""
    return judge(documents(spark, folder))
