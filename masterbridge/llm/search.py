"""Ranked lexical search: for each query, the documents that score highest.

The index is cut into shards of documents, each built by one task without a
shuffle. A shard has a row per term with its postings in blocks: places of
documents as narrow gaps, counts, and for each block the highest count and the
shortest document, which bound what the block can add to a score. The bounds
don't depend on the rest of the corpus, so shards stay valid as it grows.

A shard answers a query with Block-Max MaxScore. Term lists are read from the
one with the highest bound down, until the others together can't lift a new
document into the best ones. Those others are only asked about documents found
so far, and a block of theirs is decoded only if its bound lets one of these
reach the best. The shards' best documents are then merged.

Null and empty texts have no terms: such documents are never found, such queries
find nothing. Rows of queries with one `item_id` are one query; rows without
`item_id` or `doc_id` are left out. Other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from masterbridge.llm.common import read_table, stored
from masterbridge.operators.joins import lookup_join

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
IN_TERM = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if chr(b) in UPPER else b for b in range(256)], np.uint8)

# A shard ends with the document that fills either limit; places in it fit two bytes.
SHARD_BYTES = 16 << 20
SHARD_DOCS = 1 << 16
BLOCK = 64
BLOCK_HEAD = np.dtype([("first", "<u2"), ("count", "<u4"), ("length", "<u4")])
# Queries that one task answers at a time, and terms (each with its queries) that may be broadcast.
QUERIES = 250
BROADCAST_TERMS = 100_000

INDEX_SCHEMA = "shard long, term string, documents long, occurrences long, blocks binary, places binary, counts binary"


def _binaries(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary value per size, cut from consecutive bytes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    cut = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
    return cut.cast(pa.binary())


def _narrow(values: np.ndarray, kind: str, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary value per list: its numbers in one byte each if all fit, else as `kind`."""
    width = np.dtype(kind).itemsize
    wide = np.maximum.reduceat(values, starts) > 255
    keep = np.ones((len(values), width), bool)
    keep[:, 1:] = np.repeat(wide, sizes)[:, None]
    return _binaries(values.astype(kind).view(np.uint8).reshape(-1, width)[keep], np.where(wide, width, 1) * sizes)


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts, in order, and the place of the text of each."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = IN_TERM[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    ends = np.append(np.flatnonzero(first[inside]), np.count_nonzero(inside)).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(LOWER[data[inside]])])
    return terms, np.searchsorted(offsets, np.flatnonzero(first), "right") - 1


def _shard_rows(shard: int, ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """The index of some documents. Its first row, with an empty term, lists the
    documents themselves: their ids as `places` and their lengths in terms as `counts`."""
    terms, owner = _tokens(texts)
    lengths = np.bincount(owner, minlength=len(ids)).astype(np.int64)
    coded = terms.dictionary_encode()
    pairs, counts = np.unique(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) * len(ids) + owner, return_counts=True)
    term, place = np.divmod(pairs, len(ids))
    starts = np.flatnonzero(np.diff(term, prepend=-1))
    sizes = np.diff(np.append(starts, len(term)))
    head = (np.arange(len(term)) - np.repeat(starts, sizes)) % BLOCK == 0
    heads = np.flatnonzero(head)
    blocks = np.zeros(len(heads), BLOCK_HEAD)
    columns = [pa.array([], pa.binary())] * 3
    if len(term):
        blocks["first"], blocks["count"], blocks["length"] = place[heads], np.maximum.reduceat(counts, heads), np.minimum.reduceat(lengths[place], heads)
        columns = [_binaries(blocks.view(np.uint8), -(-sizes // BLOCK) * BLOCK_HEAD.itemsize),
                   _narrow(np.where(head, 0, np.diff(place, prepend=0)), "<u2", starts, sizes), _narrow(counts, "<u4", starts, sizes)]
    own = [b"", ids.to_numpy(zero_copy_only=False).astype("<i8").tobytes(), lengths.astype("<i8").tobytes()]
    every = pa.concat_arrays([pa.array([""]), coded.dictionary.cast(pa.string())])
    documents = np.append(np.count_nonzero(lengths), sizes)
    occurrences = np.append(lengths.sum(), np.add.reduceat(counts, starts) if len(term) else [])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(every), shard)), every, pa.array(documents.astype(np.int64)), pa.array(occurrences.astype(np.int64)),
         *[pa.concat_arrays([pa.array([one], pa.binary()), rest]) for one, rest in zip(own, columns, strict=True)]],
        names=["shard", "term", "documents", "occurrences", "blocks", "places", "counts"])


def index_documents(docs: DataFrame) -> DataFrame:
    """The index of all documents, a row per shard and term. Store it to search it more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
            while len(batch):
                room = min(int(np.searchsorted(ends, SHARD_BYTES - size)) + 1, SHARD_DOCS - sum(map(len, held)), len(batch))
                held.append(batch[:room])
                size += int(ends[room - 1])
                ends, batch = ends[room:] - ends[room - 1], batch[room:]
                if size >= SHARD_BYTES or sum(map(len, held)) == SHARD_DOCS:
                    yield _shard_rows(shard, *_whole(held))
                    shard, held, size = shard + 1, [], 0
        if held:
            yield _shard_rows(shard, *_whole(held))

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, INDEX_SCHEMA)


def _whole(batches: list[pa.RecordBatch]) -> list[pa.Array]:
    return [pa.concat_arrays([b[name] for b in batches]) for name in ("doc_id", "text")]


class Postings:
    """The postings of one term in a shard. `ease` is each document's part of
    the score that its length decides, `ease_of` gives it for a length."""

    def __init__(self, weight: int, blocks: bytes, places: bytes, counts: bytes, size: int, ease: np.ndarray, ease_of):
        self.weight, self.ease = weight, ease
        self.blocks = np.frombuffer(blocks, BLOCK_HEAD)
        self.first = self.blocks["first"].astype(np.int64)
        self.gaps = np.frombuffer(places, "<u2" if len(places) > size else np.uint8)
        self.counts = np.frombuffer(counts, "<u4" if len(counts) > size else np.uint8)
        self.bounds = self.score(self.blocks["count"].astype(np.int64), ease_of(self.blocks["length"].astype(np.int64)))
        self.bound = int(self.bounds.max())

    def score(self, count: np.ndarray, ease: np.ndarray) -> np.ndarray:
        return self.weight * (1_000_000_000 * count // (1000 * count + 8 * ease))

    def decoded(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents in some blocks."""
        at = which[:, None] * BLOCK + np.arange(BLOCK)
        real = at < len(self.gaps)
        at = np.minimum(at, len(self.gaps) - 1)
        places = (np.cumsum(self.gaps[at], axis=1, dtype=np.int64) + self.first[which, None])[real]
        return places, self.score(self.counts[at][real].astype(np.int64), self.ease[places])

    @cached_property
    def all(self) -> tuple[np.ndarray, np.ndarray]:
        return self.decoded(np.arange(len(self.blocks)))


def best_documents(lists: list[Postings], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the `k` best documents of a shard, equal scores by id."""
    lists = sorted(lists, key=lambda x: x.bound)
    below = np.cumsum([0, *[x.bound for x in lists]])  # what the lists before each one can add
    score, least, at = np.zeros(len(ids), np.int64), 1, len(lists)

    def raised(places: np.ndarray) -> int:
        return max(least, int(np.partition(score[places], -k)[-k])) if len(places) >= k else least

    while at and below[at] >= least:  # a document in none of the lists read so far may still be among the best
        at -= 1
        places, gained = lists[at].all
        score[places] += gained
        least = raised(places)
    found = np.flatnonzero(score)
    for i in range(at - 1, -1, -1):
        block = np.searchsorted(lists[i].first, found, "right") - 1
        hope = score[found] + np.where(block >= 0, lists[i].bounds[block], 0) + below[i] >= least
        found, block = found[hope], block[hope]
        places, gained = lists[i].decoded(np.unique(block[block >= 0]))
        score[places] += gained
        least = raised(found)
    found = found[score[found] >= least]
    order = np.lexsort((ids[found], -score[found]))[:k]
    return ids[found][order], score[found][order]


def query_terms(text: Column) -> Column:
    """The distinct terms of a text."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit(TERM_PATTERN), F.lit(0)))


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` best documents for each query: item_id, rank (from 1), doc_id, score.

    A term weighs more the fewer documents hold it; its part of a score grows with its
    count and shrinks with the document's length. Scores are whole numbers above 0."""
    size = index.where("term = ''").agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("occurrences"), F.lit(0))).first()
    documents, occurrences = int(size[0]), max(int(size[1]), 1)
    asked = queries.where("item_id is not null").select("item_id", F.explode(query_terms(F.col("text"))).alias("term")).distinct()
    groups = -(-queries.count() // QUERIES) or 1
    asked = asked.select(F.pmod(F.xxhash64("item_id"), F.lit(groups)).alias("group"), "item_id", "term")
    held = lookup_join(index.select("term", "documents"), asked.select("term").distinct(), "term", "inner")
    held = held.groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1)))
    wanted = asked.join(held, "term").groupBy("group", "term").agg(F.first(weight).alias("weight"), F.collect_list("item_id").alias("items"))
    own = asked.select("group").distinct().select("group", F.lit("").alias("term"), F.lit(0).cast("long").alias("weight"),
                                                 F.array().cast(wanted.schema["items"].dataType).alias("items"))
    wanted = stored(wanted.unionByName(own), "search-terms")

    def ease_of(length: np.ndarray) -> np.ndarray:
        return 10 + 90 * length * documents // occurrences

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.select(["term", "weight", "blocks", "places", "counts", "documents", "items"]).to_pylist()
        own = next(r for r in rows if r["term"] == "")
        ids, ease = np.frombuffer(own["places"], "<i8"), ease_of(np.frombuffer(own["counts"], "<i8"))
        lists = defaultdict(list)
        for r in rows:
            if r["weight"]:
                postings = Postings(r["weight"], r["blocks"], r["places"], r["counts"], r["documents"], ease, ease_of)
                for item in r["items"]:
                    lists[item].append(postings)
        best = {item: best_documents(x, ids, k) for item, x in lists.items()}
        return pa.table({"item_id": pa.array([item for item, (found, _) in best.items() for _ in found], item_type),
                         "doc_id": pa.array(np.concatenate([np.zeros(0, np.int64), *[x for x, _ in best.values()]])),
                         "score": pa.array(np.concatenate([np.zeros(0, np.int64), *[x for _, x in best.values()]]))})

    from pyspark.sql.pandas.types import to_arrow_type

    item_type = to_arrow_type(queries.schema["item_id"].dataType)
    matched = lookup_join(index, wanted, "term", "inner", BROADCAST_TERMS)
    kind = queries.schema["item_id"].dataType.simpleString()
    found = matched.groupBy("shard", "group").applyInArrow(run, f"item_id {kind}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each item of `benchmark`."""
    index = stored(index_documents(read_table(spark, folder, "documents")), "search-index")
    return search(index, read_table(spark, folder, "benchmark"))
