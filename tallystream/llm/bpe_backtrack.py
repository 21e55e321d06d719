"""Byte-pair encoding by backtracking, and decoding with an offset table.

A piece of text is covered from the left with the longest tokens that an
Aho-Corasick automaton finds.  A token is accepted after another only if merging
by rank would really leave the two side by side; otherwise a shorter token is tried, or
the last one is taken back.  A position that was given up is never tried again, so the
work is linear in the length of the piece, and the ids are those that merging by rank gives.

Decoding copies each id's bytes from one long byte string, at the offsets of a table.
"""

from __future__ import annotations

import json
import re
import struct

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm import wordbytes as wb
from tallystream.session import ship_package

# The piece pattern of byte-level vocabularies of this format.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same pieces of ASCII text, and a word with other characters, from the space before it on.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
OTHER_WORD = re.compile(r"((?:^| )[^ \x80-\U0010FFFF]*+[^\x00-\x7F][^ ]*)")
# A space in or at the end of a longer run of white space, which doesn't begin a piece of its own.
LONE_SPACE = re.compile(r"\s (?:\s|$)")
KEPT_BYTES = 24 << 20  # memory that a task spends on each kind of remembered result
ENTRY_BYTES = 200  # of a remembered result, beside its own characters


def byte_of_character() -> dict[str, int]:
    """Vocabulary files write each byte as a printable character: itself, or one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """Results of a function for the arguments seen last, in ``kept`` bytes.

    When half of them is full, its results are set aside, and those asked for again are taken back.
    """

    def __init__(self, function, kept: int = KEPT_BYTES):
        super().__init__()
        self.function, self.kept, self.size, self.older = function, kept, 0, {}

    def __missing__(self, argument):
        result = self.older.get(argument)
        if result is None:
            result = self.function(argument)
        size = ENTRY_BYTES + 4 * len(argument) + len(result)
        if size > self.kept // 100:
            return result
        if self.size + size > self.kept // 2:
            self.older = {}  # freed before the copy is made
            self.older = dict(self)
            self.clear()
            self.size = 0
        self.size += size
        self[argument] = result
        return result


def plain(token: str, of: dict[str, int] = byte_of_character()) -> bytes:
    """The bytes for which a token of a vocabulary file stands."""
    return bytes(of[c] for c in token)


class OffsetTable:
    """The bytes of all tokens in one string, with the place of each id's own."""

    def __init__(self, text: str):
        file = json.loads(text)
        tokens = {i: plain(t) for t, i in file["model"]["vocab"].items()} | {t["id"]: t["content"].encode() for t in file["added_tokens"]}
        parts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(parts), dtype=np.uint8)
        self.lengths = np.array([len(p) for p in parts])
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        places = np.repeat(self.offsets[ids] - np.cumsum(lengths) + lengths, lengths)
        return self.bytes[places + np.arange(len(places))].tobytes()


class Vocabulary:
    """Merges and token finder of one vocabulary, and the ids of pieces seen before."""

    def __init__(self, text: str):
        file = json.loads(text)
        ids = {plain(t): i for t, i in file["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        tokens = {i: t for t, i in ids.items()}
        self.rank, self.parts, self.merged = {}, {}, {}
        for rank, pair in enumerate(file["model"]["merges"]):
            left, right = (ids[plain(t)] for t in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = ids[tokens[left] + tokens[right]]
            if whole not in self.parts:
                self.rank[whole], self.parts[whole], self.merged[left, right] = rank, (left, right), whole
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.shorter = {i: next((ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ids), None) for t, i in ids.items()}
        self.length_of = {i: len(t) for i, t in tokens.items()}
        self.pieces = Remembered(lambda piece: self.encode_piece(piece.encode()), 2 * KEPT_BYTES)
        self.compatible: dict[tuple[int, int], bool] = {}
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves these two tokens side by side.

        Undoes the merges of both tokens from the latest back.  If the two parts that
        touch at some moment form a token that ranks before the merge undone last,
        it would have been merged first, and the pair can't occur.
        """
        known = self.compatible.get((left, right))
        if known is not None:
            return known
        a, b, undone = left, right, len(self.rank) + 1
        apart = True
        while True:
            whole = self.merged.get((a, b))
            if whole is not None and self.rank[whole] < undone:
                apart = False
                break
            rank_a, rank_b = self.rank.get(a, -1), self.rank.get(b, -1)
            if rank_a < 0 and rank_b < 0:
                break
            if rank_a > rank_b:
                undone, a = rank_a, self.parts[a][1]
            else:  # of equal rank, the pair further left is merged first
                undone, b = rank_b + 1, self.parts[b][0]
        if len(self.compatible) * ENTRY_BYTES > KEPT_BYTES:
            self.compatible.clear()
        self.compatible[left, right] = apart
        return apart

    def encode_piece(self, piece: bytes) -> bytes:
        """Ids of one piece, as little-endian unsigned 32-bit integers."""
        text, apart, matches = piece.decode("latin-1"), self.stay_apart, self.automaton.iter_long
        tokens: list[int] = []
        last = None
        for _, token in matches(text):  # longest tokens from the left, up to the first pair that can't be
            if last is not None and not apart(last, token):
                break
            tokens.append(token)
            last = token
        else:
            return struct.pack(f"<{len(tokens)}I", *tokens)
        size, lengths, shorter = len(piece), self.length_of, self.shorter
        at, given_up = sum(map(lengths.__getitem__, tokens)), set()
        while at < size:
            end = at + lengths[token]
            if end not in given_up and (not tokens or apart(tokens[-1], token)):
                tokens.append(token)
                at = end
                if at < size:
                    token = next(matches(text, at))[1]
            elif shorter[token] is not None:
                token = shorter[token]
            else:
                given_up.add(at)
                token = tokens.pop()
                at -= lengths[token]
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, (ASCII_PIECES if text.isascii() else PIECES).findall(text)))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; special tokens in the text are recognised."""
        if any(map(text.__contains__, self.special)):
            return b"".join(struct.pack("<I", self.special[part]) if part in self.special else self.encode(part)
                            for part in self.splitter.split(text))
        if text.isascii() or LONE_SPACE.search(text):
            return self._pieces(text)
        # Elsewhere a space begins a piece, so the text can be cut there.
        return b"".join(map(self._pieces, OTHER_WORD.split(text)))


_LOADED: dict[int, Vocabulary] = {}


def _vocabulary(shared) -> Vocabulary:
    """The vocabulary of a broadcast file, built once in each Python worker."""
    text = shared.value
    key = hash(text)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Vocabulary(text)
    return _LOADED[key]


def _slices(column: pa.Array):
    """Texts of a column, decoded a bounded slice at a time; null is an empty text."""
    for chunk in wb.chunks(column):
        yield from column.slice(chunk.first, chunk.last - chunk.first).to_pylist()


def encode_texts(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of each whole text, as little-endian unsigned 32-bit integers.

    The file is a byte-level vocabulary of the ``tokenizers`` library, read on the
    driver.  A null or empty text has no ids.  Rows that repeat, and null ids, are encoded like any other.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def run(batches):
        words = _vocabulary(shared)
        for batch in batches:
            ids = [words.encode(t or "") for t in _slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """``encoded(doc_id, ids)`` with ``text``; bytes that are not UTF-8 become U+FFFD, and null ids an empty text."""
    spark = encoded.sparkSession
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(OffsetTable(f.read()))

    def run(batches):
        table = shared.value
        for batch in batches:
            texts = [table.decode(np.frombuffer(i or b"", dtype="<u4")).decode("utf-8", "replace") for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
