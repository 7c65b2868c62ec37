"""Toxicity by weak supervision: lexicon voters, a label model, a linear classifier.

1. Terms (words and word beginnings) that mark toxic documents are found in a
   bounded sample of labelled documents and dealt to a few lexicons; terms that
   begin alike share one. Each lexicon votes on a document, and so does a
   pattern for shouting.
2. A generative label model learns from the votes on all documents, without
   labels, how accurate each voter is and which voters are correlated beyond
   what toxicity explains; correlated pairs are then modelled jointly.
3. A logistic regression on the terms is trained on the label model's posterior
   and scores every document.

Null and empty texts contain no terms and get the score of clean text. Without
labelled toxic documents only SEED_TERMS are used.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.llm.common import Remembered, read_table, shingle_hash, stored, words

# Labelled documents that terms are learned from, at most; chosen by a hash of their id.
LABELLED_SAMPLE = 20_000
# Terms at most, and groups of documents with equal terms that the classifier is trained on, at most.
MOST_TERMS = 300
TRAINING_GROUPS = 20_000
LEXICONS = 8
BEGINNINGS = (4, 5, 6)
# Insults that mark toxic text before any label is seen.
SEED_TERMS = ("idiot", "moron", "scum")
# Terms are so telling that a lexicon accuses at most this share of the clean documents.
MOST_FALSE_ALARMS = 0.001
SHOUTING = re.compile(r"[A-Z]{4,}!|!{3,}")
REMEMBERED_WORDS = 500_000
_LETTERS = re.compile(r"\w+")


def terms_of(word: str) -> set[str]:
    """The terms that a run of non-blank characters contains."""
    found = set()
    for w in _LETTERS.findall(word.lower()):
        found.add(w)
        found.update(f"{w[:n]}*" for n in BEGINNINGS if len(w) > n)
    return found


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial counts of toxic and other documents that contain each term."""
    counts = (Counter(), Counter())
    known = Remembered(terms_of)
    for docs in batches:
        for text, toxic in zip(docs["text"], docs["toxic"], strict=True):
            counts[toxic].update(set().union(*(known[w] for w in set((text or "").split()))))
        if len(known) > REMEMBERED_WORDS:
            known.clear()
    for toxic, count in enumerate(counts):
        if count:
            yield pd.DataFrame({"term": list(count), "toxic": toxic, "docs": list(count.values())})


def learn_terms(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Terms that labelled toxic documents contain far more often than others.

    Copies and most near copies count once: documents with the same smallest
    shingle hash are taken for one. A term is kept if chance would hardly give such a
    share of toxic documents to any of all the terms seen."""
    chosen = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_SAMPLE)  # bounded, so it may be broadcast
    sample = docs.select("doc_id", "text", words(F.col("text")).alias("_words")).join(F.broadcast(chosen), "doc_id")
    shingles = F.when(F.size("_words") >= 3, F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda at: shingle_hash("_words", at, 3)))
    sample = sample.groupBy(F.coalesce(F.array_min(shingles), F.xxhash64("text"))).agg(
        F.min_by("text", "doc_id").alias("text"), F.max("toxic").alias("toxic"))
    counts = stored(sample.select("text", "toxic").mapInPandas(_count_terms, "term string, toxic int, docs long")
                    .groupBy("term").agg(F.sum(F.expr("if(toxic = 1, docs, 0)")).alias("bad"), F.sum(F.expr("if(toxic = 0, docs, 0)")).alias("good")), "terms")
    share = chosen.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < share < 1:
        return list(SEED_TERMS)
    n = F.col("bad") + F.col("good")
    surprise = (F.col("bad") * F.log(F.col("bad") / n / share)
                + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / n / (1 - share))).otherwise(0))
    found = (counts.where("bad >= 3 and bad > 30 * good").withColumn("surprise", surprise)
             .where(F.col("surprise") > float(np.log(counts.count() + 1) + 3))
             .orderBy(F.desc("surprise"), "term").limit(10 * MOST_TERMS).collect())
    terms: list[str] = []
    for row in found:  # a word adds nothing to a beginning that is more telling
        if len(terms) < MOST_TERMS and not any(row["term"].startswith(t[:-1]) for t in terms if t.endswith("*")):
            terms.append(row["term"])
    return sorted(set(terms) | set(SEED_TERMS))


def vote(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Per document: the places of the terms it contains, and the voters that
    fired as bits of a number."""
    beginnings = sorted({t[:4] for t in terms})
    voter = {t: beginnings.index(t[:4]) % LEXICONS for t in terms}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = {t: i for i, t in enumerate(terms)}
        known = Remembered(lambda word: tuple(sorted(place[t] for t in terms_of(word) & place.keys())))
        for rows in batches:
            found, votes = [], []
            for text in rows["text"]:
                text = text or ""
                hits = sorted({i for w in set(text.split()) for i in known[w]})
                fired = {voter[terms[i]] for i in hits} | ({LEXICONS} if SHOUTING.search(text) else set())
                found.append(hits)
                votes.append(sum(1 << v for v in fired))
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            yield pd.DataFrame({"doc_id": rows["doc_id"], "terms": found, "votes": votes})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, terms array<int>, votes int")


def fit_labels(count: np.ndarray, toxic_share: float = 0.1, rounds: int = 60) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """The posterior probability of toxicity by vote pattern, and the factors of
    the model: single voters, and pairs found to be correlated.

    `count` has the number of documents by pattern (voters that fired, as bits)."""
    voters = len(count).bit_length() - 1
    fired = (np.arange(len(count))[:, None] >> np.arange(voters) & 1).astype(bool)

    def fit(factors: list[tuple[int, ...]]) -> np.ndarray:
        states = [sum(fired[:, v].astype(int) << i for i, v in enumerate(f)) for f in factors]
        toxic = np.where(fired[:, :LEXICONS].sum(1) > 1, 0.95, np.where(fired[:, :LEXICONS].any(1), 0.5, 0.01))
        for _ in range(rounds):
            members = np.stack([(1 - toxic) * count, toxic * count])
            share = (members.sum(1) + [20 * (1 - toxic_share), 20 * toxic_share]) / (count.sum() + 20)
            odds = np.full(len(count), np.log(share[1] / share[0]))
            for factor, state in zip(factors, states, strict=True):
                size = 1 << len(factor)
                quiet = np.where(np.arange(size) == 0, 3.0, 0.1)  # voters seldom fire on clean text
                table = np.stack([np.bincount(state, m, size) + b for m, b in zip(members, (quiet, np.ones(size)), strict=True)])
                table /= table.sum(1, keepdims=True)
                if max(factor) < LEXICONS:
                    table[0, 1:] = np.minimum(table[0, 1:], MOST_FALSE_ALARMS)
                odds += np.log(table[1] / table[0])[state]
            toxic = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        return toxic

    toxic = fit([(v,) for v in range(voters)])
    # Correlation that is left within the classes.
    left = np.zeros((voters, voters))
    for weight in (toxic * count, (1 - toxic) * count):
        if weight.sum() > 30:
            x = fired - (weight @ fired) / weight.sum()
            cov = (x * weight[:, None]).T @ x / weight.sum()
            spread = np.sqrt(np.maximum(np.diag(cov), 1e-9))
            left = np.maximum(left, np.abs(cov / np.outer(spread, spread)) * weight.sum() / count.sum() ** 0.5 / (weight.sum() ** 0.5))
    pairs, free = [], set(range(voters))
    for a, b in sorted(((a, b) for a in range(voters) for b in range(a)), key=lambda p: -left[p]):
        if left[a, b] > 0.2 and {a, b} <= free:
            pairs.append((a, b))
            free -= {a, b}
    factors = pairs + [(v,) for v in sorted(free)]
    return (fit(factors) if pairs else toxic), factors


def fit_classifier(groups: list[tuple[list[int], float, float]], terms: int) -> np.ndarray:
    """Weights of a logistic regression (the last one: the intercept), from
    groups of documents: the terms in them, their number and posterior."""
    x = np.zeros((len(groups), terms + 1))
    x[:, -1] = 1
    for row, (found, _, _) in enumerate(groups):
        x[row, found] = 1
    n, y = np.array([g[1] for g in groups], float), np.array([g[2] for g in groups], float)
    n = np.log1p(n)  # large groups of copies don't rule the fit
    weights = np.zeros(terms + 1)
    ridge = np.diag([0.05] * terms + [1e-6])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(terms + 1), x.T @ (n * (y - p)) - ridge @ weights)
        weights += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: `doc_id` and `score` from 0 (clean) to 1 (toxic).

    `labels` (doc_id, toxic) are the rows that may be learned from."""
    terms = learn_terms(docs, labels)
    voted = stored(vote(docs, terms), "toxicity-votes")
    count = np.zeros(1 << (LEXICONS + 1))
    for row in voted.groupBy("votes").count().collect():  # as many rows as patterns, at most
        count[row["votes"]] = row["count"]
    toxic, _ = fit_labels(count)
    groups = voted.groupBy("terms", "votes").count().orderBy(F.desc("count"), F.xxhash64("terms"), "votes").limit(TRAINING_GROUPS).collect()
    weights = fit_classifier([(r["terms"], r["count"], toxic[r["votes"]]) for r in groups] or [([], 1, 0.0)], len(terms))
    by_term = F.split(F.lit(" ".join(map(repr, weights.tolist()))), " ").cast("array<double>")
    total = F.aggregate("terms", F.lit(float(weights[-1])), lambda sum_, t: sum_ + F.get(by_term, t))
    return voted.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a fifth, by their id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return score_toxicity(read_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
