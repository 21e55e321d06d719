"""Text expressions: word splitting, UTF-8 repair, message templates.

Word splitting follows the single-space split used by the word-count jobs:
text is cut at every U+0020; empty words before or between spaces are kept,
trailing empty words are dropped, ``''`` gives one empty word, and text made
only of spaces (or null) gives none.  Tabs, newlines, case and punctuation
stay inside words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The template the reformat job wraps each message in: "I'm <text> !".
MESSAGE_TEMPLATE_PREFIX = "I'm "
MESSAGE_TEMPLATE_SUFFIX = " !"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(text) -> Column:
    """ARRAY<STRING> of the words of ``text`` (null for null text).

    ``rtrim`` removes trailing U+0020 only, so no trailing empty word survives
    ``split``; the first branch keeps the one empty word of ``''``.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (F.when(t == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def word_count_of(text) -> Column:
    """Number of words of ``text`` under :func:`split_words`; 0 for null."""
    return F.coalesce(F.size(split_words(text)), F.lit(0))


def decode_utf8(payload) -> Column:
    """Bytes read as UTF-8, each maximal ill-formed subsequence replaced by U+FFFD.

    Null stays null; decoding never fails.
    """
    return F.make_valid_utf8(_col(payload).cast("string"))


def is_utf8(payload) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(payload).cast("string"))


def wrap_message(text) -> Column:
    """``"I'm " + text + " !"``; a null text renders as ``null`` like string concatenation in Java."""
    return F.concat(F.lit(MESSAGE_TEMPLATE_PREFIX), F.coalesce(_col(text), F.lit("null")),
                    F.lit(MESSAGE_TEMPLATE_SUFFIX))


def upper_text(text) -> Column:
    """Full Unicode upper-casing without locale rules (``ß`` becomes ``SS``)."""
    return F.upper(_col(text))


def nonempty_lines(text) -> Column:
    """ARRAY<STRING> of the lines of ``text`` cut at U+000A, empty lines dropped.

    A carriage return before the line feed stays in the line.
    """
    return F.filter(F.split(_col(text), "\n"), lambda line: line != F.lit(""))
