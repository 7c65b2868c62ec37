"""Passages that several documents share, found without comparing all of them.

A window is WINDOW neighbouring symbols (bytes or words) of one document. Each
window names one of its short runs, the one with the smallest hash, as its
anchor; equal windows name equal anchors. So it is enough to look at anchors
that two or more documents have, and only at the symbols around them:

1. anchors of all documents are dealt by hash, and shared ones are kept. Short
   anchors are shared by chance, the more often the more texts there are. A window
   also holds half of its other symbols, or more, on one side of its anchor; so a
   longer run, the anchor with those before or after it, can be dealt instead;
2. the segments that the windows of shared anchors cover are cut out and dealt by
   anchor, equal segments only once for each block of texts;
3. an index over the segments of each shard finds the smallest document that
   contains each window. The two users of this module differ in that index.

Intermediate results are stored in the shared folder. Memory is bounded by a
batch, a shard, and the longest document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterbridge.llm.common import scratch, stored, text_blocks, with_rows_of
from masterbridge.llm.hashing import run_hashes, window_hashes

WINDOW = 50
# Anchors in one group when shared ones are looked for, and symbols in one shard's index; on average.
GROUP_ANCHORS = 2_000_000
SHARD_SYMBOLS = 500_000
# Segments in documents that are compared with their windows' smallest documents at once.
USES_AT_ONCE = 50_000
# Greater than any doc_id that a window is compared with.
NOBODY = 2 ** 63 - 1

# For a block of texts: a code for each symbol, and each text's first symbol.
Coder = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
# For the symbols of segments in a row, the segments' sizes and smallest documents:
# the smallest document of the window at each place (anything where none is whole).
Index = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Passages:
    """What to look for: how texts become symbols of which type, an anchor's length,
    and whether anchors are compared with the symbols on one side of them."""

    code: Coder
    symbol: type
    anchor: int
    index: Index
    with_sides: bool = False


def anchor_places(codes: np.ndarray, firsts: np.ndarray, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All anchors in a block of texts, in order: their places, their hashes, and
    the first symbol and the end of the windows that chose each of them."""
    choices = WINDOW - anchor + 1
    hashes = window_hashes(codes, anchor)
    if len(hashes) < choices:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    low_bits = 2 ** 28 - 1  # of a place; the window tells the others
    least, span = (hashes & ~np.uint64(low_bits)) | (np.arange(len(hashes), dtype=np.uint64) & np.uint64(low_bits)), 1
    while 2 * span <= choices:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = choices - span
    least = np.minimum(least[:len(least) - rest], least[rest:])
    whole = np.ones(len(least), bool)  # windows within one text
    for end in firsts[1:-1]:
        whole[max(0, end - WINDOW + 1):end] = False
    windows = np.flatnonzero(whole)
    places = windows + (((least[whole] & np.uint64(low_bits)).astype(np.int64) - windows) & low_bits)
    new = np.flatnonzero(np.diff(places, prepend=-1))
    return places[new], hashes[places[new]], windows[new], windows[np.append(new[1:], len(windows))[:len(new)] - 1] + WINDOW


def with_sides(codes: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of anchors together with half of a window's other symbols:
    those before the anchor, those after it, or both, as its windows have them."""
    side = (WINDOW - anchor + 1) // 2
    before, after = places[low <= places - side], places[high >= places + anchor + side]
    return np.concatenate([before, after]), np.concatenate(
        [run_hashes(codes, before - side, before + anchor), run_hashes(codes, after, after + anchor + side)])


def _packed(values: np.ndarray) -> bytes:
    """Numbers as bytes, the first byte of each, then the second ones and so on: small numbers compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(column: pa.ChunkedArray, symbol: type) -> np.ndarray:
    size = np.dtype(symbol).itemsize
    parts = [np.frombuffer(b.as_py(), np.uint8).reshape(size, -1).T.ravel() for b in column]
    return np.concatenate([np.empty(0, np.uint8), *parts]).view(symbol)


def _blobs(schema_names: list[str], key: np.ndarray, *columns: np.ndarray, pack: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> pa.RecordBatch:
    """One row for each key, with the other columns' values as bytes."""
    order = np.argsort(key, kind="stable")
    keys, cuts = np.unique(key[order], return_index=True)
    parts = [[pack(x) for x in np.split(c[order], cuts[1:])] if len(keys) else [] for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), *(pa.array(p, pa.binary()) for p in parts)], schema_names)


def _binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Byte strings that hold so many values each."""
    ends = np.concatenate([[0], np.cumsum(sizes * values.itemsize)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def in_several(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, whether two documents among these have it; and the hashes of those that do."""
    if not len(hashes):
        return np.zeros(0, bool), hashes
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
    shared = np.minimum.reduceat(ids[order], starts) < np.maximum.reduceat(ids[order], starts)
    several = np.empty(len(hashes), bool)
    several[order] = np.repeat(shared, np.diff(np.append(starts, len(hashes))))
    return several, hashes[order[starts[shared]]]


def shared_anchors(docs: DataFrame, what: Passages, groups: int) -> DataFrame:
    """`doc_id` and `places`: the anchors that another document has too.

    An anchor that several documents of one block of texts have is known to be
    shared: its group gets one witness from the block (a place of -1), so that a
    very common one doesn't gather there. Its own places are dealt by document.
    Within a group, 32 bits of a hash tell anchors apart well enough: a chance
    match only adds a candidate."""
    names = ["group", "hashes", "ids", "places"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids, single, known = rows["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64), [], []
            for first, data, offsets in text_blocks(rows["text"]):
                codes, firsts = what.code(data, offsets)
                places, hashes, low, high = anchor_places(codes, firsts, what.anchor)
                if what.with_sides:
                    places, hashes = with_sides(codes, places, low, high, what.anchor)
                text = np.searchsorted(firsts, places, "right") - 1
                of, places = ids[first + text], (places - firsts[text]).astype(np.int32)
                several, common = in_several(hashes, of)
                known.append((of[several], places[several]))
                single.append((hashes[~several], of[~several], places[~several]))
                single.append((common, np.zeros(len(common), np.int64), np.full(len(common), -1, np.int32)))
            if single:
                hashes, of, places = map(np.concatenate, zip(*single, strict=True))
                yield _blobs(names, (hashes % np.uint64(groups)).astype(np.int64), (hashes // np.uint64(groups)).astype(np.uint32), of, places, pack=_packed)
                of, places = map(np.concatenate, zip(*known, strict=True))
                dealt = _blobs(["group", "ids", "places"], of % groups, of, places, pack=_packed)
                yield pa.RecordBatch.from_arrays([dealt["group"], pa.array([b""] * len(dealt), pa.binary()), dealt["ids"], dealt["places"]], names)

    def share(table: pa.Table) -> pa.Table:
        known = pc.equal(pc.binary_length(table["hashes"]), 0)
        rest, known = table.filter(pc.invert(known)), table.filter(known)
        hashes, ids, places = _unpacked(rest["hashes"], np.uint32), _unpacked(rest["ids"], np.int64), _unpacked(rest["places"], np.int32)
        own = places >= 0
        anchors, number = np.unique(hashes, return_inverse=True)
        low, high, common = np.full(len(anchors), 2 ** 63 - 1), np.full(len(anchors), -2 ** 63), np.zeros(len(anchors), bool)
        np.minimum.at(low, number[own], ids[own])
        np.maximum.at(high, number[own], ids[own])
        common[number[~own]] = True
        kept = own & ((low < high) | common)[number]
        # One row for each anchor, or for each document with all that were known; not one for each group and document.
        ones = pa.RecordBatch.from_arrays([pa.array(ids[kept]), _binary(places[kept], np.ones(int(kept.sum()), np.int64))], ["doc_id", "places"])
        return pa.Table.from_batches([ones, _blobs(["doc_id", "places"], _unpacked(known["ids"], np.int64), _unpacked(known["places"], np.int32))])

    found = docs.mapInArrow(find, "group long, hashes binary, ids binary, places binary")
    return found.groupBy("group").applyInArrow(share, "doc_id long, places binary")


def smallest_owners(symbols: np.ndarray, sizes: np.ndarray, owners: np.ndarray, index: Index) -> np.ndarray:
    """The smallest document of the window at each place; NOBODY where a segment has no whole one.

    Only segments with a window whose hash another one has too are indexed; in
    all others, each window belongs to the segment's own documents alone."""
    least = np.full(len(symbols), NOBODY)
    hashes = window_hashes(symbols.astype(np.uint64), WINDOW)
    of = np.repeat(np.arange(len(sizes)), sizes)[:len(hashes)]
    at = np.flatnonzero(np.arange(len(hashes)) + WINDOW <= np.cumsum(sizes)[of])
    of = of[at]
    least[at] = owners[of]
    _, number, count = np.unique(hashes[at], return_inverse=True, return_counts=True)
    some = np.zeros(len(sizes), bool)
    some[of[count[number.ravel()] > 1]] = True
    if some.any():
        inside = np.repeat(some, sizes)
        least[inside] = np.where(least[inside] == NOBODY, NOBODY, index(symbols[inside], sizes[some], owners[some]))
    return least


def pieces(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of the runs that begin at `starts`, one run after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _values(column: pa.ChunkedArray, symbol: type) -> tuple[np.ndarray, np.ndarray]:
    """The values in a column of byte strings, one string after the other, and how many each has."""
    sizes = pc.binary_length(column).to_numpy().astype(np.int64) // np.dtype(symbol).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), symbol), sizes


def joined_runs(of: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places in ascending order of `of` and `low`, overlapping ones of one text joined."""
    reach = np.maximum.accumulate(high)
    new = np.flatnonzero(np.concatenate([[True], (low[1:] > reach[:-1]) | (of[1:] != of[:-1])])[:len(of)])
    return of[new], low[new], reach[np.append(new[1:], len(of))[:len(new)] - 1]


def earlier_windows(candidates: DataFrame, what: Passages, shards: int) -> DataFrame:
    """`doc_id` and `runs` (one or more rows for each document): first symbol and
    end of what is covered by windows that a document with a smaller id has too.

    A segment is what the windows that chose one anchor cover. Of equal segments in
    a block of texts, only those of the smallest document go to the index, as one
    row; all windows of the others have an earlier document already. So rows grow
    with the texts, not with the number of shards, and a segment that very many
    documents have comes once from each block."""
    names = ["shard", "doc_id", "places", "symbols"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids, place_lists = rows["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64), rows["places"].to_pylist()
            for first, data, offsets in text_blocks(rows["text"]):
                codes, firsts = what.code(data, offsets)
                own = [b"".join(places) for places in place_lists[first:first + len(firsts) - 1]]
                of = np.repeat(np.arange(len(own)), [len(b) // 4 for b in own])
                places, anchors, low, high = anchor_places(codes, firsts, what.anchor)
                shared = np.searchsorted(places, np.unique(np.frombuffer(b"".join(own), np.int32) + firsts[of]))
                anchors, low, high = anchors[shared], low[shared], high[shared]
                of = np.searchsorted(firsts, low, "right") - 1
                doc = ids[first + of]
                keys = run_hashes(codes, low, high)
                order = np.lexsort((low, doc, keys))
                starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]) != 0)
                segment = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
                smallest = doc[order] == doc[order[starts]][segment]
                one, uses = order[starts], order[smallest]
                size = (high - low)[one]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((anchors[one] % np.uint64(shards)).astype(np.int64)), pa.array(doc[one]),
                     _binary((low - firsts[of])[uses], np.bincount(segment[smallest], minlength=len(one))),
                     _binary(codes[pieces(low[one], size)].astype(what.symbol), size)], names)
                later = np.sort(order[~smallest])
                text, begin, end = joined_runs(of[later], low[later], high[later])
                texts, runs = np.unique(text, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + texts] % shards), pa.array(ids[first + texts]),
                     _binary((np.stack([begin, end], 1) - firsts[text][:, None]).ravel(), 2 * runs), _binary(np.empty(0, what.symbol), 0 * runs)], names)

    def look_up(table: pa.Table) -> pa.Table:
        settled = pc.equal(pc.binary_length(table["symbols"]), 0)
        known = table.filter(settled).select(["doc_id", "places"]).rename_columns(["doc_id", "runs"])
        table = table.filter(pc.invert(settled))
        symbols, sizes = _values(table["symbols"], what.symbol)
        starts, uses = _values(table["places"], np.int64)
        ids, ends = table["doc_id"].to_numpy(), np.cumsum(sizes)
        _, one, segment = np.unique(run_hashes(symbols.astype(np.uint64), ends - sizes, ends), return_index=True, return_inverse=True)
        symbols, sizes = symbols[pieces((ends - sizes)[one], sizes[one])], sizes[one]
        owners = np.full(len(sizes), NOBODY)
        np.minimum.at(owners, segment, ids)
        least = smallest_owners(symbols, sizes, owners, what.index)
        begins = np.cumsum(sizes) - sizes
        segment, ids = np.repeat(segment, uses), np.repeat(ids, uses)
        found_ids, found = [np.empty(0, np.int64)], [np.empty((0, 2), np.int64)]
        for part in np.split(np.arange(len(ids)), range(USES_AT_ONCE, len(ids), USES_AT_ONCE)):
            size = sizes[segment[part]]
            earlier = np.zeros(int(size.sum()) + 1, bool)
            earlier[1:] = least[pieces(begins[segment[part]], size)] < np.repeat(ids[part], size)
            # No window starts at a segment's last place, so no run goes on into the next one.
            edges = np.flatnonzero(earlier[1:] != earlier[:-1]).reshape(-1, 2)
            use = np.searchsorted(np.cumsum(size), edges[:, 0], "right")
            found_ids.append(ids[part][use])
            found.append(edges + (starts[part] - np.cumsum(size) + size)[use][:, None] + [0, WINDOW - 1])
        return pa.concat_tables([known, pa.Table.from_batches([_blobs(["doc_id", "runs"], np.concatenate(found_ids), np.concatenate(found))])])

    return candidates.mapInArrow(cut, "shard long, doc_id long, places binary, symbols binary").groupBy("shard").applyInArrow(look_up, "doc_id long, runs binary")


def with_earlier_windows(docs: DataFrame, what: Passages) -> DataFrame:
    """`doc_id`, `text` and `runs` (null: none) of all documents: first symbols and
    ends of what is covered by windows that a document with a smaller id has too."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    with scratch(docs.sparkSession, "passages") as keep:
        shared = keep(shared_anchors(docs, what, 1 + total // (20 * GROUP_ANCHORS)), "shared-anchors")
        anchors = shared.agg(F.sum(F.octet_length("places") / 4)).first()[0] or 0
        candidates = with_rows_of(docs, shared.groupBy("doc_id").agg(F.collect_list("places").alias("places")))
        runs = earlier_windows(candidates, what, 1 + int(anchors * 1.5 * WINDOW / SHARD_SYMBOLS))
        runs = stored(runs.groupBy("doc_id").agg(F.collect_list("runs").alias("runs")), "earlier-windows")
    return with_rows_of(docs, runs, "left")


def covered(runs: list[bytes] | None, size: int) -> np.ndarray:
    """Which of a document's symbols lie in one of the runs."""
    if not runs:
        return np.zeros(size, bool)
    edges = np.frombuffer(b"".join(runs), np.int64).reshape(-1, 2)
    change = np.bincount(edges[:, 0], minlength=size + 1) - np.bincount(edges[:, 1], minlength=size + 1)
    return np.cumsum(change[:-1]) > 0
