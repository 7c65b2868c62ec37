"""Near copies: a Jaccard join of word n-gram sets by grouped prefixes.

Two documents link if their sets of word shingles have at least a given Jaccard
similarity; callers choose it and the shingles' length (four words and 0.85 if
they do not). Sorted by any common order, such sets have a run of shingles in
common near their beginning, if enough of it is taken (the prefix).

1. Frequent shingles come last in that order, so prefixes hold rare ones. Runs
   of RUN shingles are compared, not single ones: documents that merely share a
   passage have many of its shingles, but others in between.
2. Documents with the same prefix and set size collapse into one group; groups
   that share a run of their prefixes form clusters, and only clusters go on.
3. Clusters are expanded to their distinct sets. Starting from any set, those
   that link to it are found by exact counting and taken as the next starting
   points, until all components are known; a set that was reached is never
   compared again. Large clusters are handled in pairs of blocks.

Texts are cut into words after A-Z is lower-cased. A text with fewer words than
a shingle is a single one; one without words (or null) has none and no links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.llm.common import BROADCAST_IDS, read_table, scratch, stored, text_blocks, with_rows_of
from masterbridge.llm.components import connected_components
from masterbridge.llm.hashing import window_hashes, word_hashes
from masterbridge.operators.joins import anti_join

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85
# Neighbouring shingles of a prefix that similar sets share; with more than 3, small sets would have too few.
RUN = 2
# Up to this similarity, small sets can be similar without a run in common; single shingles are compared.
NO_RUNS_PERCENT = 66
# Shingles known as frequent, at most. Any number gives right results; more make prefixes rarer.
MOST_FREQUENT = 200_000
# Shingles in one block of a cluster.
BLOCK_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of so many words."""
    for _, data, offsets in text_blocks(texts):
        hashes, firsts = word_hashes(data, offsets, lower=True)
        shingles = window_hashes(hashes, words)
        for first, end in zip(firsts[:-1], firsts[1:], strict=True):
            if end - first >= words:
                yield np.unique(shingles[first:end - words + 1])
            else:
                yield window_hashes(hashes[first:end], end - first) if end > first else np.empty(0, np.uint64)


def frequent_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """The most frequent shingles, the rarest of them first."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shingles in two or more documents of a batch, with their number."""
        for rows in batches:
            sets = list(shingle_sets(rows["text"], words))
            shingles, n = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.empty(0, np.uint64), np.empty(0, int))
            yield pa.RecordBatch.from_arrays([pa.array(shingles[n > 1].view(np.int64)), pa.array(n[n > 1].astype(np.int64))], ["shingle", "n"])

    counts = docs.select("text").mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.where("n > 3").orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).select("shingle").toPandas()
    return rows["shingle"].to_numpy(np.int64).view(np.uint64)[::-1].copy()


def prefix_length(size: int, percent: int) -> int:
    """Two similar sets of which one has this size share one of so many first shingles."""
    return size - -(-percent * size // 100) + 1


def prefix_runs(ordered: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the runs in a set's prefix; similar sets share one.

    Of the sets' common shingles, each shingle that only one set has separates
    two neighbours at most. So of enough neighbours, RUN are not separated, and
    the prefix is long enough for them and the separating ones before them."""
    run = RUN if percent > NO_RUNS_PERCENT else 1
    longest = (100 - percent) * run * len(ordered) // 100 + run
    return window_hashes(ordered[:longest], min(run, len(ordered)))


def prefixes(texts: pa.Array, frequent: np.ndarray, words: int, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each text: its shingles, the runs of their prefix, and the key of the
    group of sets with this prefix and size."""
    known = np.argsort(frequent)
    table = frequent[known]
    for found in shingle_sets(texts, words):
        ordered = found
        if len(found) and len(table):
            at = np.minimum(np.searchsorted(table, found), len(table) - 1)
            common = table[at] == found
            ordered = np.concatenate([found[~common], frequent[np.sort(known[at[common]])]])
        runs = prefix_runs(ordered, percent) if len(found) else ordered
        key = window_hashes(np.append(runs, np.uint64(len(found))), len(runs) + 1)[0]
        yield found, runs, int(key.view(np.int64))


def keyed_sets(docs: DataFrame, frequent: np.ndarray, words: int, percent: int) -> DataFrame:
    """Per document: set size, a hash of the whole set, and its group's key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sizes, keys, groups = [], [], []
            for found, _, group in prefixes(rows["text"], frequent, words, percent):
                sizes.append(len(found))
                keys.append(int(window_hashes(found, len(found))[0].view(np.int64)) if len(found) else 0)
                groups.append(group)
            yield pa.RecordBatch.from_arrays([rows["doc_id"].cast(pa.int64()), *(pa.array(x, pa.int64()) for x in (sizes, keys, groups))],
                                             ["doc_id", "n_shingles", "set_key", "prefix_key"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key long, prefix_key long")


def groups_with_runs_in_common(docs: DataFrame, frequent: np.ndarray, words: int, percent: int) -> DataFrame:
    """`a` and `b`: groups that share a run, each with the smallest such group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = {group: runs for _, runs, group in prefixes(rows["text"], frequent, words, percent) if len(runs)}
            runs = np.concatenate([np.empty(0, np.uint64), *found.values()])
            groups = np.repeat(np.array(list(found), np.int64), [len(r) for r in found.values()])
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(groups)], ["run", "prefix_key"])

    # Both sides of the join are dealt out by run in the same way, so neither is dealt again.
    members = docs.select("text").mapInArrow(run, "run long, prefix_key long").repartition("run")
    pivots = members.groupBy("run").agg(F.min("prefix_key").alias("pivot"))
    return members.join(pivots, "run").where("prefix_key <> pivot").select(F.col("prefix_key").alias("a"), F.col("pivot").alias("b")).distinct()


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the smallest id in its component of similar sets.

    A set is only compared with those that share a shingle of its prefix, under
    the order of the shingles' numbers in these sets."""
    sizes = np.array([len(s) for s in sets])
    shingles, number = np.unique(np.concatenate(sets), return_inverse=True)
    count = np.bincount(number.ravel(), minlength=len(shingles))
    rarity = np.empty(len(shingles), np.int64)
    rarity[np.argsort(count, kind="stable")] = np.arange(len(shingles))
    own = [np.sort(x) for x in np.split(rarity[number.ravel()], np.cumsum(sizes)[:-1])]
    first = [x[:prefix_length(len(x), percent)] for x in own]
    shingle, of = np.concatenate(first), np.repeat(np.arange(len(sets)), [len(x) for x in first])
    by_shingle = np.argsort(shingle, kind="stable")
    of, starts = of[by_shingle], np.searchsorted(shingle[by_shingle], np.arange(len(shingles) + 1))
    marked = np.zeros(len(shingles), np.int32)
    reached = np.zeros(len(sets), bool)
    root = np.empty(len(sets), np.int64)
    for begin in np.argsort(ids):
        if reached[begin]:
            continue
        queue, reached[begin], root[begin] = [begin], True, ids[begin]
        while queue:
            at = queue.pop()
            near = np.unique(np.concatenate([of[starts[s]:starts[s + 1]] for s in first[at]]))
            near = near[~reached[near]]
            near = near[(100 * sizes[near] >= percent * sizes[at]) & (100 * sizes[at] >= percent * sizes[near])]
            if not len(near):
                continue
            marked[own[at]] = 1
            shared = np.add.reduceat(marked[np.concatenate([own[i] for i in near])], np.concatenate([[0], np.cumsum(sizes[near])[:-1]]))
            marked[own[at]] = 0
            links = near[100 * shared >= percent * (sizes[at] + sizes[near] - shared)]
            reached[links], root[links] = True, ids[begin]
            queue.extend(links.tolist())
    return root.tolist()


def near_copy_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per document: `n_shingles` and `component_id`, the smallest doc_id among
    the documents that links lead to, itself included."""

    def link_block(rows: pd.DataFrame) -> pd.DataFrame:
        block = list(shingle_sets(pa.array(rows["text"], pa.string()), shingle_words))
        return pd.DataFrame({"a": rows["doc_id"], "b": link_sets(rows["doc_id"].to_numpy(), block, similar_percent)})

    docs = docs.select("doc_id", "text")
    with scratch(docs.sparkSession, "near-copies") as keep:
        frequent = frequent_shingles(docs, shingle_words)
        sets = keep(keyed_sets(docs, frequent, shingle_words, similar_percent), "sets")
        some = sets.where("n_shingles > 0")
        clusters = connected_components(groups_with_runs_in_common(docs, frequent, shingle_words, similar_percent), keep)
        # Groups that are alone are clusters too if their sets differ.
        groups = some.groupBy("prefix_key").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"))
        clusters = groups.join(clusters.withColumnRenamed("id", "prefix_key"), "prefix_key", "left").where(
            "component is not null or low <> high").select("prefix_key", F.coalesce("component", "prefix_key").alias("cluster"))
        # One document stands for all with the same set.
        distinct = some.groupBy("prefix_key", "n_shingles", "set_key").agg(F.min("doc_id").alias("doc_id"))
        distinct = keep(distinct.join(clusters, "prefix_key").select("doc_id", "n_shingles", "cluster"), "distinct-sets")
        blocks = distinct.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
        own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
        placed = distinct.join(blocks, "cluster").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        placed = placed.select("doc_id", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        links = with_rows_of(docs, placed).groupBy("cluster", "i", "j").applyInPandas(link_block, "a long, b long")
        roots = connected_components(links, keep)
        by_set = some.groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("id"))
        by_set = by_set.join(roots, "id", "left").select("n_shingles", "set_key", F.coalesce("component", "id").alias("component_id"))
        return stored(sets.join(by_set, ["n_shingles", "set_key"], "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")), "near-copies")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    return near_copy_components(read_table(spark, folder, "documents"))


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The first document of each component, with all its columns. Documents
    without words, null texts included, have no near copies and stay."""
    others = near_copy_components(docs, shingle_words, similar_percent).where("doc_id <> component_id")
    return anti_join(docs, others, "doc_id", BROADCAST_IDS)
