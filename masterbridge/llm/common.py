"""What the corpus operators share: reading tables, storing intermediates, Arrow texts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.sources import workspace

# Bytes of text that a vectorised step handles at once; one longer text is handled alone.
BLOCK_BYTES = 1 << 20


class Remembered(dict):
    """Results of `make` by key, made when first asked for."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written once to the cluster's shared folder and read back, so later
    passes neither repeat its work nor depend on the executors that did it."""
    path = workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like `stored` whose tables are removed at the end. What is
    returned from inside must be stored elsewhere by then."""
    folder = workspace(spark, label)

    def keep(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


# Ids that may be broadcast, so that texts needn't be shuffled to find them.
BROADCAST_IDS = 2_000_000


def with_rows_of(docs: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """Documents joined to `found`, by doc_id. Only texts that have a row there are
    shuffled, unless these are too many; with how='left' the others keep nulls."""
    ids = found.select("doc_id").distinct()
    if ids.count() > BROADCAST_IDS:
        return docs.join(found, "doc_id", how)
    own = docs.join(F.broadcast(ids), "doc_id", "left_semi").join(found, "doc_id")
    if how == "inner":
        return own
    rest = docs.join(F.broadcast(ids), "doc_id", "left_anti")
    return own.unionByName(rest.withColumns({f.name: F.lit(None).cast(f.dataType) for f in found.schema if f.name != "doc_id"}))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of a string column in blocks of whole rows.

    Yields (first row, bytes, offsets); row `first + i` is
    `bytes[offsets[i]:offsets[i + 1]]`. Nulls are empty.
    """
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


# Words are runs of anything but blanks, tabs and line ends.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0))


def shingle_hash(words_column: str, at: Column, size: int) -> Column:
    """A hash of `size` consecutive words of an array column from place `at` (from 0)."""
    return F.xxhash64(*[F.get(F.col(words_column), at + i) for i in range(size)])
