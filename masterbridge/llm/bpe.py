"""Byte-pair encoding and decoding of whole texts with a compiled merge automaton.

The automaton reads tokens: a state stands for the token read last and has an
arc for each token that may follow it in a proper encoding. It starts with one
arc per base symbol, all allowed everywhere, and every merge (a, b) -> ab adds
one gadget, in merge order:

- the state entered by `a` loses its arc `b` (the pair would have been merged);
- an arc `ab` appears wherever an arc `a` is at that moment;
- the state entered by `ab` starts as a copy of the one entered by `b`.

Copies are kept as references with the merge at which they were taken, so the
automaton stays linear in the number of merges. Exactly one token path spells
a given word, which makes encoding table-driven: for each prefix, the last
token is the one whose arc leaves the state of the prefix before it.

Null text encodes like empty text: no tokens.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterbridge.llm.common import Remembered, read_table

# Encoded words that a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
# Token ids in one Arrow batch sent back to Spark.
BATCH_TOKENS = 1_000_000

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_SPACES = regex.compile(r"\p{White_Space}+")
# Characters that str.split takes for white space and Unicode doesn't.
_NOT_SPACES = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    names = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [names[b] for b in range(256)]


class MergeAutomaton:
    """Tokens as arcs, compiled from a list of merges (see the module's docstring)."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.word_end = word_end
        self.inner = {s: i for s, i in vocabulary.items() if not s.endswith(word_end)}
        self.final = {s.removesuffix(word_end): i for s, i in vocabulary.items() if s.endswith(word_end)}
        self.reach: dict[str, int] = {}  # by its first four symbols, the length of the longest token within a word
        for s in self.inner:
            if len(s) > 3:
                self.reach[s[:4]] = max(self.reach.get(s[:4], 4), len(s))
        self.longest_final = max(map(len, self.final), default=0)
        self.cuts: dict[tuple[int, int], int] = {}
        self.copied_from: dict[int, tuple[int, int]] = {}  # state: (state it copies, as of merge)
        self.appears_with: dict[int, tuple[int, int]] = {}  # arc: (arc it appears beside, as of merge)
        for at, (a, b) in enumerate(merges):
            self._add_gadget(vocabulary[a], vocabulary[b], vocabulary[a + b], at)
        self.arcs: dict[tuple[int, int], bool] = {}

    def _add_gadget(self, a: int, b: int, merged: int, at: int) -> None:
        if merged in self.copied_from:
            raise ValueError(f"token {merged} is made by two merges")
        self.cuts[a, b] = at
        self.copied_from[merged] = (b, at)
        self.appears_with[merged] = (a, at)

    def _has_arc(self, state: int, arc: int) -> bool:
        """Whether no gadget cut the arc from the state or from what they derive from."""
        until: float = float("inf")
        while True:
            beside, since = arc, float("inf")
            while True:
                at = self.cuts.get((state, beside))
                if at is not None and at < until and at <= since:
                    return False
                if beside not in self.appears_with:
                    break
                beside, since = self.appears_with[beside]
            if state not in self.copied_from:
                return True
            state, until = self.copied_from[state]

    def encode(self, word: str) -> list[int]:
        """The tokens of one pre-split word, given as byte symbols.

        Follows the longest arc first and steps back from dead ends. A prefix
        is spelled by one path only, so no position is entered twice.
        """
        inner, final, reach, arcs, size = self.inner, self.final, self.reach, self.arcs, len(word)
        longest_final = self.longest_final
        path: list[int] = []
        starts: list[int] = []
        dead: set[int] = set()
        start, end = 0, size
        while start < size:
            if end == size:  # a new position: only the last token of a word ends with it
                token = final.get(word[start:]) if size - start <= longest_final else None
                if token is not None:
                    if not path:
                        return [token]
                    step = (path[-1], token)
                    allowed = arcs.get(step)
                    if allowed is None:
                        allowed = arcs[step] = self._has_arc(*step)
                    if allowed:
                        path.append(token)
                        return path
                end = start + reach.get(word[start:start + 4], 3)
                if end >= size:
                    end = size - 1
            while end > start:
                token = inner.get(word[start:end])
                if token is not None and end not in dead:
                    if not path:
                        break
                    step = (path[-1], token)
                    allowed = arcs.get(step)
                    if allowed is None:
                        allowed = arcs[step] = self._has_arc(*step)
                    if allowed:
                        break
                end -= 1
            if end > start:
                path.append(token)
                starts.append(start)
                start, end = end, size
            elif path:
                dead.add(start)
                path.pop()
                start, end = starts.pop(), start - 1
            else:
                raise ValueError(f"the vocabulary cannot spell {word!r}")
        return path


class TextEncoder:
    """Encodes and decodes whole texts as a word-level BPE vocabulary file says:
    NFC, lower case, words split by character class, white space dropped."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as f:
            settings = json.load(f)
        model = settings["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        vocabulary = {s: i for s, i in model["vocab"].items() if s not in self.special}
        self.automaton = MergeAutomaton(vocabulary, merges, model["end_of_word_suffix"])
        self.labels = {i: s for s, i in vocabulary.items()} | {i: s for s, i in self.special.items()}
        self.bytes_to_symbols = {b: s for b, s in enumerate(byte_symbols())}
        self._special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._id_bytes = {i: i.to_bytes(4, "little") for i in self.labels}
        self._words = Remembered(self._encode_word)
        self._pieces = Remembered(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isalnum()):
            piece = piece.encode().decode("latin-1").translate(self.bytes_to_symbols)
        return b"".join([self._id_bytes[i] for i in self.automaton.encode(piece)])

    def _encode_word(self, word: str) -> bytes:
        """Little-endian 32-bit ids of text without white space."""
        if "<" in word and self._special_split and len(parts := self._special_split.split(word)) > 1:
            return b"".join(self._id_bytes[self.special[p]] if p in self.special else self._encode_word(p) for p in parts)
        if not word.isascii():
            # Lower case goes character by character, so a final sigma stays a plain one.
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
        word = word.lower()
        if word.isascii() and word.isalpha():
            return self._pieces[word]
        return b"".join(map(self._pieces.__getitem__, _PIECES.findall(word)))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, as little-endian 32-bit numbers."""
        text = text or ""
        words = _SPACES.split(text) if _NOT_SPACES.search(text) else text.split()
        for known in (self._words, self._pieces):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
        return b"".join(map(self._words.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs that the ids take, with a blank between two."""
        return " ".join(map(self.labels.__getitem__, ids))


@lru_cache(maxsize=2)
def text_encoder(vocabulary_file: str) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    return TextEncoder(vocabulary_file)


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Per document: `token_ids` and `decoded`, the text those ids decode to.

    The vocabulary file must be readable under the same path on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary_file)

        def batch(doc_ids: list[int], parts: list[bytes]) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<i4")
            ends = np.cumsum([0] + [len(p) // 4 for p in parts], dtype=np.int32)
            decoded = [encoder.decode(np.frombuffer(p, "<i4").tolist()) for p in parts]
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(ends, ids), pa.array(decoded, pa.string())],
                ["doc_id", "token_ids", "decoded"])

        for rows in batches:
            doc_ids, parts, tokens = [], [], 0
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                parts.append(encoder.encode(text.as_py()))
                doc_ids.append(doc_id.as_py())
                tokens += len(parts[-1]) // 4
                if tokens >= BATCH_TOKENS:
                    yield batch(doc_ids, parts)
                    doc_ids, parts, tokens = [], [], 0
            if parts:
                yield batch(doc_ids, parts)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>, decoded string")


def encoding_digests(spark, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of both results."""
    encoded = encode_documents(read_table(spark, folder, "documents"), vocabulary_file or default_vocabulary())
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
