"""Removes word passages that an earlier document has too.

Every word inside a run of 50 words that also starts in a document with a
smaller doc_id is removed; runs are judged on the texts as given. Equal runs
are found in shards (see `passages`): each shard has an FM-index, and the
segments are matched against it by backward search, which gives all places of
each window. Kept words are joined by one blank. Null and empty
texts have no words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.llm.common import WORD_PATTERN, read_table, stored, with_rows_of
from masterbridge.llm.hashing import word_hashes
from masterbridge.llm.passages import WINDOW, Passages, covered, with_earlier_windows
from masterbridge.llm.suffixes import FmIndex, joined

_WORDS = re.compile(WORD_PATTERN)


def smallest_by_search(symbols: np.ndarray, sizes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The smallest owner of the window at each place.

    All segments are read side by side from their ends. Each further word extends
    the match to the left; beyond a window's length, the match is widened to all
    rows that share the window, which drops its last word."""
    text, inside = joined(symbols, sizes)
    index = FmIndex(text, WINDOW)
    smallest = np.minimum.reduceat(np.repeat(owners, sizes + 1)[index.order], index.edges[:-1])
    least = np.zeros(len(text), np.int64)
    longest = np.argsort(-sizes, kind="stable")
    ends, sizes = (np.cumsum(sizes + 1) - 1)[longest], sizes[longest]
    low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(text))
    for n in range(1, int(sizes[0]) + 1):
        live = np.searchsorted(-sizes, -n, "right")
        at = ends[:live] - n
        low, high = index.extend(text[at], low[:live], high[:live])
        if n >= WINDOW:
            group = index.group[low]
            least[at] = smallest[group]
            low, high = index.edges[group], index.edges[group + 1]
    return least[inside]


BY_WORD = Passages(word_hashes, np.uint64, 8, smallest_by_search)


def remove_word_passages(docs: DataFrame) -> DataFrame:
    """Per document: the `kept` words as text, `n_words` before and `n_removed`.
    A document that loses nothing keeps its words, joined by one blank too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            kept, sizes, removed = [], [], []
            for text, runs in zip(rows["text"], rows["runs"], strict=True):
                words = _WORDS.findall(text.as_py() or "")
                gone = covered(runs.as_py(), len(words))
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if removed[-1] else words))
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"].cast(pa.int64()), pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "kept", "n_words", "n_removed"])

    return with_earlier_windows(docs, BY_WORD).mapInArrow(run, "doc_id long, kept string, n_words long, n_removed long")


def without_words(text: str, gone: Callable[[int], np.ndarray]) -> str:
    """The text without some of its words, each with the blanks after it; all else,
    line ends included, stays as it is. `gone` tells them, given the number of words."""
    starts = np.array([m.start() for m in _WORDS.finditer(text)] + [len(text)])
    lost = np.concatenate([[False], gone(len(starts) - 1), [False]])
    edges = np.concatenate([[0], starts[np.flatnonzero(lost[1:] != lost[:-1])], [len(text)]]).tolist()
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def cut_word_passages(docs: DataFrame) -> DataFrame:
    """All documents, with all their columns, without the word passages that an
    earlier one has; `n_chars`, if there, is their new length. Documents that lose
    nothing stay exactly as they are, null texts included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            cut = [without_words(text.as_py(), partial(covered, runs.as_py())) for text, runs in zip(rows["text"], rows["runs"], strict=True)]
            yield pa.RecordBatch.from_arrays([rows["doc_id"].cast(pa.int64()), pa.array(cut, pa.string())], ["doc_id", "cut"])

    name = max(docs.columns, key=len) + "_cut"  # no column of the documents has this name
    changed = with_earlier_windows(docs, BY_WORD).where("runs is not null").mapInArrow(run, "doc_id long, cut string").withColumnRenamed("cut", name)
    both = with_rows_of(docs, stored(changed, "cut-texts"), "left")
    new = {"text": F.coalesce(name, "text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.char_length(name).cast(docs.schema["n_chars"].dataType), F.col("n_chars"))
    return both.select(*[new.get(c, F.col(c)).alias(c) for c in docs.columns])


def document_words_kept(spark: SparkSession, folder: str) -> DataFrame:
    return remove_word_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
