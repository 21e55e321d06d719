"""A ledger of quality rules: every rule is evaluated once, policies are applied afterwards.

The ledger holds one row per document with the measurements and one bit per
failed rule.  A policy is a named bit mask of the rules that reject a document,
so a new policy, or the effect of leaving one rule out, needs no second look at
the text: both are bit operations over the ledger.  Everything here is a
built-in column expression; no text leaves its row and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"

# Each rule is true for a document that fails it.  The position in this list is the rule's bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "shouting": "2 * n_capitals > word_chars",
    "few_letters": "2 * n_letters < word_chars",
}
BASE_RULES = ("few_words", "repeated_words")

# Policies by version: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE_RULES,
    "prose-1": tuple(RULES),
}


def mask(rules) -> int:
    """The bit mask of some rules."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words lie in windows of ``size`` words that the array holds twice or more.

    Windows are sorted by hash, so equal ones are neighbours; the positions of
    those with an equal neighbour are sorted again, and each adds the words that
    the next one does not cover.
    """
    n = F.size(words) - size + 1
    windows = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        F.xxhash64(*(F.get(words, i + k) for k in range(size))).alias("h"), i.alias("i")))
    same = lambda s, k, x: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
    repeated = _let(F.sort_array(windows), lambda s: F.transform(
        F.filter(F.transform(s, lambda x, k: F.when(same(s, k - 1, x) | same(s, k + 1, x), x["i"])), lambda i: i.isNotNull()),
        lambda i: i))
    covered = _let(F.sort_array(repeated), lambda p: F.aggregate(
        F.transform(p, lambda i, k: F.least(F.lit(size), F.coalesce(F.get(p, k + 1) - i, F.lit(size)))),
        F.lit(0).cast("long"), lambda total, x: total + x))
    return F.when(n > 1, covered).otherwise(F.lit(0).cast("long"))


def _count(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that a character class holds."""
    return F.length(F.regexp_replace(text, f"[^{pattern}]+", "")).cast("long")


def ledger(documents: DataFrame) -> DataFrame:
    """Measurements and the failure bits of every rule, one row per row of ``documents``.

    Words are runs of characters other than U+0020 and U+0009 to U+000D.  A null
    or empty text has no words; it fails ``few_words``.  Rows that repeat, and null
    ids, are measured like any other; columns other than ``doc_id`` and ``text`` are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text"))
    words = F.filter(F.split("text", f"{SPACES}+"), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACES[1:-1]}]"))
    measured = rows.select(
        "doc_id",
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                       repeated_window_words(w).alias("n_repeat_words"))).alias("w"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                       (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
        F.length(F.regexp_replace("text", f"{SPACES}+", "")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).alias("n_symbols"),
        _count(F.col("text"), r"\p{Lu}").alias("n_capitals"),
        _count(F.col("text"), r"\p{L}").alias("n_letters"),
    ).select("doc_id", "w.n_words", "word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines", "n_capitals", "n_letters")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed)


def apply_policy(rows: DataFrame, policy: str, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """The ledger with ``kept``: whether a document fails none of the policy's rules."""
    return rows.withColumn("kept", F.col("failed_rules").bitwiseAND(mask(policies[policy])) == 0)


def ablations(rows: DataFrame, policy: str, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """For each rule of a policy: documents that fail it, and documents kept if only this rule went.

    One aggregation over distinct bit patterns, of which there are at most two to
    the number of rules.
    """
    patterns = rows.groupBy(F.col("failed_rules").bitwiseAND(mask(policies[policy])).alias("bits")).count()
    return patterns.select("count", "bits", F.explode(F.array(*(
        F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in policies[policy]))).alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"))
