"""Packing tokenised documents into training sequences of one fixed length.

Every document becomes its token ids and an end id. Whole windows are cut off
first; what is left of each document is shorter than a window. The histogram
of these lengths (in steps of GRAIN tokens) is covered by combinations of up to
three lengths that fill a window: non-negative least squares says how often to
repeat each one, and the counts are rounded down to what is there. Lengths
that no combination took are packed greedily: they fill the gaps that rounding
to steps left in the combined windows, then windows of their own, and are cut
where one is full. The last few tokens go into sequences whose length is a power of two,
which need no padding. Most documents stay in one piece.

Documents are packed with others of their partition, in groups of about
GROUP_TOKENS tokens, so there is no shuffle and memory is bounded by the group
and the longest document. Null and empty texts are a lone end id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterbridge.llm.bpe import default_vocabulary, text_encoder
from masterbridge.llm.common import read_table

WINDOW = 2048
END_ID = 1
GRAIN = 32
GROUP_TOKENS = 4_000_000
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_bytes binary"

# (document's place in the group, start, length, sequence, offset)
Piece = tuple[int, int, int, int, int]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least ||a x - b||, by active sets."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[used] = 0
        if gain.max(initial=0) <= 1e-9 * max(1.0, b.max(initial=0)):
            break
        used[gain.argmax()] = True
        while True:
            at = np.flatnonzero(used)
            free = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if (free > 0).all():
                x[:] = 0
                x[at] = free
                break
            below = free <= 0
            step = (x[at][below] / np.maximum(x[at][below] - free[below], 1e-300)).min()
            x[at] += step * (free - x[at])
            used[at[x[at] <= 1e-12]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


@lru_cache(maxsize=4)
def window_combinations(steps: int) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All combinations of one to three lengths that sum to `steps`, and how
    often each length (row: length - 1) is in each (column)."""
    combinations = [(steps,)] + [(steps - a, a) for a in range(1, steps // 2 + 1)]
    combinations += [(steps - a - b, b, a) for a in range(1, steps // 3 + 1) for b in range(a, (steps - a) // 2 + 1)]
    uses = np.zeros((steps, len(combinations)))
    for i, lengths in enumerate(combinations):
        np.add.at(uses[:, i], np.array(lengths) - 1, 1)
    return combinations, uses


def combine(lengths: dict[int, int], window: int, grain: int) -> tuple[list[list[int]], list[int]]:
    """Combine pieces (key: length, each below the window) into windows.
    Returns the keys in each window and the keys left over."""
    by_step = defaultdict(list)
    for key, length in lengths.items():
        by_step[-(-length // grain)].append(key)
    combinations, uses = window_combinations(window // grain)
    present = np.array([len(by_step[s + 1]) for s in range(window // grain)], float)
    repeats = non_negative_least_squares(uses, present)
    windows = []
    for i in np.argsort(-repeats, kind="stable"):
        needs = [(s + 1, int(uses[s, i])) for s in np.flatnonzero(uses[:, i])]
        for _ in range(min(int(repeats[i] + 1e-6), *(len(by_step[s]) // n for s, n in needs))):
            windows.append([by_step[s].pop() for s in combinations[i]])
    return windows, list(chain.from_iterable(by_step[s] for s in sorted(by_step, reverse=True)))


def pack(sizes: list[int], first_sequence: int = 0, window: int = WINDOW, grain: int = GRAIN) -> tuple[list[Piece], int]:
    """Place documents of these many tokens. Returns the pieces and the number
    of the next unused sequence."""
    pieces: list[Piece] = []
    sequence = first_sequence
    for doc, size in enumerate(sizes):
        for start in range(0, size - window + 1, window):
            pieces.append((doc, start, window, sequence, 0))
            sequence += 1
    left = {doc: size % window for doc, size in enumerate(sizes) if size % window}
    windows, loose = combine(left, window, grain)
    gap = sum(window - sum(left[doc] for doc in docs) for docs in windows)
    spare = sum(left[doc] for doc in loose)
    while windows and gap > spare:  # too little is left over to fill the gaps
        freed = windows.pop()
        gap -= window - sum(left[doc] for doc in freed)
        spare += sum(left[doc] for doc in freed)
        loose += freed
    gaps = []
    for docs in windows:
        offset = 0
        for doc in docs:
            pieces.append((doc, sizes[doc] - left[doc], left[doc], sequence, offset))
            offset += left[doc]
        if offset < window:
            gaps.append((sequence, offset, window - offset))
        sequence += 1
    gaps.reverse()
    at, offset, room = 0, 0, 0
    for doc in loose:
        start, rest = sizes[doc] - left[doc], left[doc]
        while rest:
            if not room and gaps:
                at, offset, room = gaps.pop()
            elif not room:
                at, offset, room = sequence, 0, min(window, 1 << (spare.bit_length() - 1))
                sequence += 1
            length = min(rest, room)
            pieces.append((doc, start, length, at, offset))
            start, rest, offset, room, spare = start + length, rest - length, offset + length, room - length, spare - length
    return pieces, sequence


def pack_documents(docs: DataFrame, vocabulary_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: where it starts in the document, its
    sequence and offset there, and its ids as little-endian 32-bit numbers."""
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary_file)
        sequence = TaskContext.get().partitionId() << 40

        def packed(doc_ids: list[int], ids: list[bytes]) -> pa.RecordBatch:
            nonlocal sequence
            sizes = [len(x) // 4 for x in ids]
            pieces, sequence = pack(sizes, sequence, window)
            doc, start, length, at, offset = map(list, zip(*pieces, strict=True))
            columns = [[doc_ids[d] for d in doc], start, length, [sizes[d] for d in doc], at, offset]
            tokens = [ids[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, length, strict=True)]
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), pa.array(tokens, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_bytes"])

        doc_ids, ids, tokens = [], [], 0
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                doc_ids.append(doc_id.as_py())
                ids.append(encoder.encode(text.as_py()) + end)
                tokens += len(ids[-1]) // 4
                if tokens >= GROUP_TOKENS:
                    yield packed(doc_ids, ids)
                    doc_ids, ids, tokens = [], [], 0
        if ids:
            yield packed(doc_ids, ids)
        pa.default_memory_pool().release_unused()  # the worker lives on

    return docs.select("doc_id", "text").mapInArrow(run, PIECES_SCHEMA)


def packed_pieces(spark, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Pack every document; return where each piece lies and a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), vocabulary_file or default_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
