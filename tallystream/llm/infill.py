"""Fill-in-the-middle examples: a text is cut twice and its middle moved behind the rest.

A model that reads such texts learns to write what belongs between a beginning and an end.
Cuts fall between units (lines, sentences or words).  Where units end follows from the
classes of the characters, which a wavelet matrix holds as three bit planes for a chunk of
whole texts.  Its rank queries count the characters of one class before a place; added up over the
classes that end a unit they count units, and bisection on these counts finds the place after a
given number of units.  Bytes inside a character are a class too, so the same ranks turn
places in UTF-8 into numbers of characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm import wordbytes as wb
from tallystream.session import ship_package

OTHER, SPACE, STOP, NEWLINE, INSIDE = range(5)
CLASS_BITS = 3
CLASSES = np.full(256, OTHER, dtype=np.uint8)
CLASSES[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = SPACE
CLASSES[[ord(c) for c in ".!?"]] = STOP
CLASSES[0x0A] = NEWLINE
CLASSES[0x80:0xC0] = INSIDE  # second and later bytes of a character

# A unit ends after each character of these classes, and at the end of the text.
UNITS = {"line": (NEWLINE,), "sentence": (STOP, NEWLINE), "word": (SPACE, NEWLINE)}
MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle


class BitPlane:
    """Bits packed into words, with the number of set bits before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(len(bits) // 64 * 8 + 8, dtype=np.uint8)
        packed[:-(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Set bits before each place."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Ranks of small numbers: one bit plane for each bit, sorted by the bits above it."""

    def __init__(self, values: np.ndarray):
        self.planes: list[tuple[int, BitPlane, int]] = []
        for shift in reversed(range(CLASS_BITS)):
            bits = (values >> shift & 1).astype(bool)
            self.planes.append((shift, BitPlane(bits), len(bits) - int(np.count_nonzero(bits))))
            values = np.concatenate([values[~bits], values[bits]])

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How often ``value`` stands before each place."""
        first, last = np.zeros(1, dtype=np.int64), at
        for shift, plane, zeros in self.planes:
            if value >> shift & 1:
                first, last = zeros + plane.rank(first), zeros + plane.rank(last)
            else:
                first, last = first - plane.rank(first), last - plane.rank(last)
        return last - first


def unit_ends(matrix: WaveletMatrix, unit: str, at: np.ndarray) -> np.ndarray:
    """Unit ends before each place."""
    return sum(matrix.rank(c, at) for c in UNITS[unit])


def after_units(matrix: WaveletMatrix, unit: str, start: np.ndarray, stop: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The place after the first ``count`` units of each text, by bisection on the counts of unit ends."""
    wanted = unit_ends(matrix, unit, start) + count
    low, high = start.copy(), stop.copy()
    while np.any(low < high):
        middle = (low + high) // 2
        enough = unit_ends(matrix, unit, middle) >= wanted
        low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
    return low


def _rearrange(unit: str, markers: tuple[str, str, str]):
    before_prefix, before_suffix, before_middle = (m.encode() for m in markers)

    def run(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            for chunk in wb.chunks(batch.column("text")):
                rows = batch.slice(chunk.first, chunk.last - chunk.first)
                draws = [rows.column(c).to_numpy() for c in ("draw_a", "draw_b")]
                form = rows.column("form").to_pylist()
                matrix = WaveletMatrix(CLASSES[chunk.data])
                start, stop = chunk.offsets[:-1], chunk.offsets[1:]
                last = chunk.data[np.maximum(stop - 1, 0)] if len(chunk.data) else np.zeros(len(start), dtype=np.uint8)
                unclosed = (stop > start) & ~np.isin(CLASSES[last], UNITS[unit])
                units = unit_ends(matrix, unit, stop) - unit_ends(matrix, unit, start) + unclosed
                cuts = np.sort([d % (units + 1) for d in draws], axis=0)
                first, second = (after_units(matrix, unit, start, stop, c) for c in cuts)
                chars = [to - at - matrix.rank(INSIDE, to) + matrix.rank(INSIDE, at) for at, to in ((start, first), (first, second))]
                outputs = []
                for i, kind in enumerate(form):
                    text, a, b = chunk.text(i), int(first[i] - start[i]), int(second[i] - start[i])
                    prefix, suffix = before_prefix + text[:a], before_suffix + text[b:]
                    outputs.append(text if kind == "plain" else
                                   (prefix + suffix if kind == "psm" else suffix + prefix) + before_middle + text[a:b])
                plain = np.array([kind == "plain" for kind in form], dtype=bool)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(units, pa.int64()), rows.column("form"),
                     *(pa.array(c, pa.int64(), mask=plain) for c in chars), pa.array(outputs, pa.string())],
                    ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])
    return run


def _draw(seed: int, number: int) -> Column:
    """The ``number``-th 32-bit draw of a document, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, unit: str = "line", percent: int = 100, suffix_first_percent: int = 50,
                   seed: int = 7, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``(doc_id, n_units, form, prefix_chars, middle_chars, output)`` for every row of ``documents(doc_id, text)``.

    About ``percent`` of the texts are rearranged, ``suffix_first_percent`` of these as ``spm``
    (suffix, prefix, middle) and the others as ``psm``.  The rest stay ``plain``, with null lengths,
    and so does every empty text and every text that holds a marker.  A null text is empty.  The cuts
    depend only on ``doc_id`` and ``seed``: rows that repeat an id are cut at the same draws, and rows without an
    id share one draw.  Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    plain = (F.col("text") == "") | (_draw(seed, 3) % 100 >= percent)
    for marker in markers:
        plain = plain | F.contains("text", F.lit(marker))
    form = F.when(plain, "plain").when(_draw(seed, 4) % 100 < suffix_first_percent, "spm").otherwise("psm")
    drawn = docs.select("doc_id", "text", form.alias("form"), _draw(seed, 1).alias("draw_a"), _draw(seed, 2).alias("draw_b"))
    return drawn.mapInArrow(_rearrange(unit, markers), "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string")


def restore(examples: DataFrame, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``examples(form, output)`` with ``text``, the text from which each output was made."""
    parts = F.split("output", "|".join(map(re.escape, markers)), -1)
    text = (F.when(F.col("form") == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col("form") == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col("output")))
    return examples.withColumn("text", text)
