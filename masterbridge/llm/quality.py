"""Quality rules as weak supervision: rules vote, a fitted model weighs the votes.

Each rule reads counts taken from the whole text and votes good, bad or
abstains. How often each rule votes each way on good documents and on each
kind of bad ones is estimated by expectation-maximisation over the vote patterns of all documents
(their number is bounded by the number of rules, so only counts of patterns
reach the driver). A document is kept if its posterior probability of being
good is at least one half and it passes two hard minimum requirements.

Null text has no words; documents without words fail the hard requirements.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterbridge.llm.common import BROADCAST_IDS, read_table, shingle_hash, stored, words
from masterbridge.operators.joins import anti_join

WINDOW = 5
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GOOD, BAD, ABSTAIN = 1, 0, 2
# Share of bad documents assumed before any vote is seen.
PRIOR_BAD = 0.15
# The rules' thresholds are set so that each accuses at most this share of the good documents.
MOST_FALSE_ALARMS = 0.02

# By rule: what it measures, what it takes for bad, what for good. Between the two it abstains.
RULES: dict[str, tuple[str, str, str]] = {
    "length": ("n_words", "value < 10", "value >= 30"),
    "word_length": ("word_chars / n_words", "value < 2.5 or value > 12", "value between 3 and 10"),
    "symbols": ("n_symbols / n_words", "value > 0.1", "value < 0.03"),
    "repeated_lines": ("n_dup_lines / n_lines", "value > 0.5", "value < 0.1"),
    "repeated_words": ("n_repeat_words / n_words", "value > 0.2", "value < 0.05"),
    "capitals": ("n_capitals / word_chars", "value > 0.3", "value < 0.1"),
    "variety": ("n_distinct_words / n_words", "value < 0.2", "value > 0.35"),
}


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def text_counts(docs: DataFrame) -> DataFrame:
    """Per document, the counts that the rules read.

    `n_repeat_words` counts words inside a window of five words that the text
    has twice or more, the first occurrence included. Windows are compared by
    sorting: a window's code is (hash, place), so equal windows are neighbours.
    """
    text = F.coalesce("text", F.lit(""))
    n = F.size("_words")
    places = F.sequence(F.lit(0), n - WINDOW)
    spread = F.expr("9223372036854775807 div greatest(size(_words), 1)")
    code = lambda at: F.pmod(shingle_hash("_words", at, WINDOW), spread) * n + at
    window_at = lambda x: F.slice("_words", (F.pmod(x, n) + 1).cast("int"), WINDOW)
    equal = lambda a, b: F.coalesce((a - F.pmod(a, n) == b - F.pmod(b, n)) & (window_at(a) == window_at(b)), F.lit(False))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select("doc_id", words(F.col("text")).alias("_words"), lines.alias("_lines"),
                    F.char_length(text).alias("_chars"),
                    _without(text, SYMBOLS).alias("_plain"), _without(text, CAPITALS).alias("_low"),
                    _without(text, " \t\n\x0b\x0c\r").alias("word_chars"))
        .withColumn("_codes", F.when(n >= WINDOW, F.sort_array(F.transform(places, code))).otherwise(F.array().cast("array<bigint>")))
        .withColumn("_repeats", F.sort_array(F.transform(
            F.filter("_codes", lambda x, i: equal(x, F.get("_codes", i + 1)) | equal(x, F.get("_codes", i - 1))),
            lambda x: F.pmod(x, n))))
        .select(
            "doc_id",
            n.cast("long").alias("n_words"),
            F.col("word_chars").cast("long"),
            (F.col("_chars") - F.col("_plain")).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.aggregate(
                F.transform("_repeats", lambda at, i: F.least(F.lit(WINDOW).cast("long"), F.coalesce(F.get("_repeats", i + 1) - at, F.lit(WINDOW).cast("long")))),
                F.lit(0).cast("long"), lambda total, x: total + x).alias("n_repeat_words"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.col("_chars") - F.col("_low")).cast("long").alias("n_capitals"),
            F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words")))


def votes(counts: DataFrame) -> DataFrame:
    """Adds `votes`: each rule's GOOD, BAD or ABSTAIN (also where it has nothing to
    measure) as one digit of a number to the base of three."""
    def vote(measure: str, bad: str, good: str) -> Column:
        value = f"({measure.replace(' / ', ' / nullif(') + ', 0)' if ' / ' in measure else measure})"
        return F.expr(f"case when {bad.replace('value', value)} then {BAD} when {good.replace('value', value)} then {GOOD} else {ABSTAIN} end")

    number = sum((vote(*rule) * 3 ** i for i, rule in enumerate(RULES.values())), F.lit(0))
    return counts.withColumn("votes", number)


def fit_votes(voted: DataFrame, rounds: int = 50) -> list[float]:
    """The probability that a document is good, by the number of its vote pattern.

    A bad document mostly has one kind of defect, which one rule measures and
    the others don't see. So there is one class of good documents and one for
    each rule's defect; expectation-maximisation over the patterns of all
    documents estimates their shares and how each rule votes in each class.
    Beliefs about the rules (each is right more often than wrong) smooth the
    estimates, and alone decide where there are no documents.
    """
    rules = len(RULES)
    count = np.zeros(3 ** rules)
    for row in voted.groupBy("votes").count().collect():
        count[row["votes"]] = row["count"]
    pattern = np.arange(3 ** rules)[:, None] // 3 ** np.arange(rules) % 3
    cast = (pattern[:, :, None] == np.arange(3)).astype(float)
    belief = np.tile(np.array([0.1, 8.0, 1.9]), (rules + 1, rules, 1))  # by vote: BAD, GOOD, ABSTAIN
    belief[np.arange(rules) + 1, np.arange(rules)] = [8.0, 0.5, 1.5]
    shares = np.array([1 - PRIOR_BAD] + [PRIOR_BAD / rules] * rules)
    table = belief / belief.sum(2, keepdims=True)
    for _ in range(rounds):
        fit = np.exp(np.log(shares)[:, None] + np.einsum("crv,prv->cp", np.log(table), cast))
        fit /= fit.sum(0)
        members = fit * count
        shares = (members.sum(1) + 20 * np.array([1 - PRIOR_BAD] + [PRIOR_BAD / rules] * rules)) / (count.sum() + 20)
        table = np.einsum("cp,prv->crv", members, cast) + belief
        table /= table.sum(2, keepdims=True)
        table[0, :, BAD] = np.minimum(table[0, :, BAD], MOST_FALSE_ALARMS)
    return fit[0].tolist()


def judge(voted: DataFrame, probability: list[float]) -> DataFrame:
    by_pattern = F.split(F.lit(" ".join(map(repr, probability))), " ").cast("array<double>")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (voted.withColumn("base_failed", base_failed).withColumn("quality", F.get(by_pattern, F.col("votes")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def document_quality(spark, folder: str) -> DataFrame:
    """The counts, votes' verdict and quality probability of every document."""
    voted = stored(votes(text_counts(read_table(spark, folder, "documents"))), "text-counts")
    return judge(voted, fit_votes(voted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns. Null and empty texts
    have too few words and go."""
    voted = stored(votes(text_counts(docs)), "text-counts")
    return anti_join(docs, judge(voted, fit_votes(voted)).where("not kept"), "doc_id", BROADCAST_IDS)
