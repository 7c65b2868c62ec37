"""Removes byte passages that an earlier document has too.

Every byte inside a 50-byte string that also starts in a document with a
smaller doc_id is removed; strings are judged on the texts as given. Equal
strings are found in shards (see `passages`): the shard's Burrows-Wheeler
transform is expanded breadth-first until common prefixes of 50 bytes are
known. What is left may not be valid UTF-8 and is returned as bytes. Null and
empty texts stay empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.llm.common import read_table
from masterbridge.llm.passages import WINDOW, Passages, covered, with_earlier_windows
from masterbridge.llm.suffixes import common_prefix_groups, joined, suffix_ranks

# Shorter anchors are shared by chance more often; longer ones lie closer together, so more segments are dealt.
ANCHOR_BYTES = 16


def _codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data.astype(np.uint64), offsets


def smallest_by_prefix(symbols: np.ndarray, sizes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The smallest owner of the window at each place."""
    text, inside = joined(symbols, sizes)
    order = np.argsort(suffix_ranks(text, WINDOW), kind="stable")
    group = common_prefix_groups(text, order, WINDOW)
    owner = np.repeat(owners, sizes + 1)[order]
    least = np.empty(len(text), np.int64)
    least[order] = np.minimum.reduceat(owner, np.flatnonzero(np.diff(group, prepend=-1)))[group]
    return least[inside]


def remove_byte_passages(docs: DataFrame) -> DataFrame:
    """Per document: the `kept` bytes, `n_bytes` before, and how many bytes in
    how many runs were removed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            kept, sizes, removed, spans = [], [], [], []
            for text, runs in zip(rows["text"], rows["runs"], strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                gone = covered(runs.as_py(), len(data))
                kept.append(data[~gone].tobytes())
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                spans.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"].cast(pa.int64()), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    found = with_earlier_windows(docs, Passages(_codes, np.uint8, ANCHOR_BYTES, smallest_by_prefix, with_sides=True))
    return found.mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def document_bytes_kept(spark: SparkSession, folder: str) -> DataFrame:
    return remove_byte_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
