"""Token files: ids of whole documents in blocks of byte planes, compressed with zstandard.

A file row is a *segment* of whole documents.  Its ids are cut into blocks of a
fixed number of ids; a block is transposed, so that the first bytes of all ids come
first, then the second bytes, and so on, and each plane is compressed by itself.  High bytes
are nearly constant and take almost no room.  The index holds the compressed length of
every plane, so a reader can go straight to any block.

Segments are stored with Spark's Parquet writer, which publishes a file only when its task has
succeeded, so a lost executor leaves no partial file.
"""

from __future__ import annotations

import json
import os
import re
import struct

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm import wordbytes as wb
from tallystream.llm.bpe_backtrack import KEPT_BYTES, Remembered, byte_of_character
from tallystream.session import ship_package

BLOCK_IDS = 1 << 14
SEGMENT_IDS = 1 << 20  # a segment ends with the document that reaches this many ids
# How the tokenizer file cuts lower-cased text.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Plain words are of printable ASCII and accented Latin letters, without apostrophes and special tokens.  The same cut for them, and any other word.
PLAIN = r"!-&(-;=-~\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u017F"
PLAIN_PIECES = re.compile(r"[a-z\u00DF-\u017F]+|[0-9]|[^ a-z0-9\u00DF-\u017F]+")
OTHER_WORD = re.compile(rf"((?<![^ ])[{PLAIN}]*+[^ {PLAIN}][^ ]*)")
SCHEMA = "part int, first_id long, doc_ids array<long>, doc_sizes array<long>, plane_sizes array<int>, planes binary"


def pack_ids(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compressed lengths of all planes of all blocks, and the planes."""
    pack, planes = zstandard.ZstdCompressor(level=3).compress, []
    for at in range(0, len(ids), BLOCK_IDS):
        block = np.ascontiguousarray(ids[at:at + BLOCK_IDS], dtype="<u4")
        planes += [pack(p.tobytes()) for p in np.ascontiguousarray(block.view(np.uint8).reshape(-1, 4).T)]
    return [len(p) for p in planes], b"".join(planes)


def unpack_ids(plane_sizes, planes: bytes) -> np.ndarray:
    """The ids of a segment."""
    unpack, at, blocks = zstandard.ZstdDecompressor().decompress, 0, []
    for i in range(0, len(plane_sizes), 4):
        rows = []
        for size in plane_sizes[i:i + 4]:
            rows.append(np.frombuffer(unpack(planes[at:at + size]), dtype=np.uint8))
            at += size
        blocks.append(np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.zeros(0, dtype="<u4")


class WordEncoder:
    """A tokenizer whose pieces never cross white space, applied once to each distinct piece of plain words, and to other words."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        if json.loads(tokenizer)["pre_tokenizer"]["pretokenizers"][0]["pattern"] != {"Regex": PIECE_PATTERN}:
            raise ValueError("the tokenizer doesn't cut words as this encoder does")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.character = {b: c for c, b in byte_of_character().items()}
        self.pieces = Remembered(self._piece, 4 * KEPT_BYTES)
        self.words = Remembered(self._word, KEPT_BYTES // 2)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        plain, *rest = OTHER_WORD.split(_spaced(text or ""))
        found = [*map(self.pieces.__getitem__, PLAIN_PIECES.findall(plain.lower()))]
        for word, plain in zip(rest[::2], rest[1::2]):
            found.append(self.words[word])
            found += map(self.pieces.__getitem__, PLAIN_PIECES.findall(plain.lower()))
        return b"".join(found)

    def _word(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _piece(self, piece: str) -> bytes:
        tokens = self.model.tokenize(piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.character))
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])


def _spaced(text: str) -> str:
    for space in "\n\t\r\v\f":
        if space in text:
            text = text.replace(space, " ")
    return text


_ENCODERS: dict[int, WordEncoder] = {}


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 2) -> None:
    """Encode every whole text, add ``end_id``, and write segments in ascending order of ``doc_id``.

    The tokenizer must treat white space as a separator only, ignore case and cut between
    letters and punctuation, as ``word_bpe_49k.json`` does.  A null or empty text is the end id alone.  Rows without a ``doc_id`` come
    first; rows that repeat one follow each other in the order of their texts.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def run(batches):
        key = hash(shared.value)
        if key not in _ENCODERS:
            _ENCODERS[key] = WordEncoder(shared.value)
        end, part, first = np.uint32(end_id).tobytes(), TaskContext.get().partitionId(), 0
        docs, held, size = [], [], 0

        def segment():
            ids = np.frombuffer(b"".join(held), dtype="<u4")
            sizes, planes = pack_ids(ids)
            return pa.RecordBatch.from_pylist([{"part": part, "first_id": first, "doc_ids": docs, "doc_sizes": [len(h) // 4 for h in held],
                                                "plane_sizes": sizes, "planes": planes}], schema=ARROW)
        for batch in batches:
            names, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            for chunk in wb.chunks(texts):
                encoded = map(_ENCODERS[key].encode, texts.slice(chunk.first, chunk.last - chunk.first).to_pylist())
                for name, ids in zip(names[chunk.first:chunk.last], encoded):
                    docs.append(name)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_IDS:
                        yield segment()
                        docs, held, first, size = [], [], first + size, 0
        if docs:
            yield segment()
    (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(run, SCHEMA).write.option("compression", "none").parquet(path))


ARROW = pa.schema([("part", pa.int32()), ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64())),
                   ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document; ``start`` counts the ids of all documents before it."""
    ship_package(spark)
    segments = spark.read.parquet(path)
    totals = segments.select("part", F.aggregate("doc_sizes", F.lit(0).cast("long"), lambda t, n: t + n).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["plane_sizes"], row["planes"])
                ends = np.cumsum(row["doc_sizes"])
                begins = ends - row["doc_sizes"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["first_id"] + row["base"], pa.int64()),
                     pa.array(row["doc_sizes"], pa.int64()), pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])
    return segments.join(starts, "part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
