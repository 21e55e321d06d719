"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

Lines come in batches of documents, the largest ids first.  Each batch becomes a
*run*: one row per distinct line hash, sorted by hash, with the number of
documents that hold the line.  A new batch is matched with the runs by an
anti-join: what no run holds yet is new, and its last document in this batch is
the one that keeps the line; for the rest only the count is added.  A new run goes to
level 0; when a level holds ``FAN_OUT`` runs they are merged into one run of the
next level, so a hash is rewritten once per level, whatever the number of batches.

Everything is built-in column expressions: no text leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.graph import saved
from tallystream.operators.hot_keys import join_unique

FAN_OUT = 4
SPACES = "\x20\x09\x0A\x0B\x0C\x0D"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def line_hash(line: Column, min_length: int) -> Column:
    """Hash of a line, stripped of white space at both ends and with A-Z lower-cased; null if that is shorter."""
    def of(t: Column) -> Column:
        small = F.when(F.length(t) == F.octet_length(t), F.lower(t)).otherwise(F.translate(t, CAPITALS, SMALL))
        return F.when(F.length(t) >= min_length, F.xxhash64(small))
    return _let(F.btrim(line, F.lit(SPACES)), of)


def long_lines(documents: DataFrame, min_length: int = 40) -> DataFrame:
    """``(doc_id, text_key, at, hash)`` of every line of at least ``min_length`` characters."""
    return (documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(
        F.transform(F.split("text", "\n"), lambda line: line_hash(line, min_length))).alias("at", "hash"))
        .where("hash is not null"))


class LineRuns:
    """Levelled runs ``(hash, n_docs, last_doc)``; batches are added in descending order of ids."""

    def __init__(self):
        self.levels: list[list[DataFrame]] = []

    def rows(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.union, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add the lines ``(doc_id, hash)`` of a batch as a run, and merge levels that are full."""
        own = lines.select("hash", "doc_id").distinct().groupBy("hash").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        runs = self.rows()
        if runs is not None:
            known = runs.where("last_doc is not null").select("hash")
            own = own.join(known, "hash", "left_anti").union(
                own.join(known, "hash", "left_semi").select("hash", "n_docs", F.lit(None).cast("long").alias("last_doc")))
        run, level = saved(own.repartition("hash").sortWithinPartitions("hash")), 0
        while True:
            if len(self.levels) == level:
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < FAN_OUT:
                return
            run = saved(_merge(reduce(DataFrame.union, self.levels[level])).sortWithinPartitions("hash"))
            self.levels[level] = []
            level += 1

    def shared(self, min_documents: int) -> DataFrame:
        """Hashes that at least ``min_documents`` documents hold, with the document that keeps the line."""
        return _merge(self.rows()).where(F.col("n_docs") >= min_documents)


def _merge(runs: DataFrame) -> DataFrame:
    return runs.groupBy("hash").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


def drop_shared_lines(documents: DataFrame, min_documents: int = 5, min_length: int = 40, batches: int = 5) -> DataFrame:
    """``documents`` without the long lines that many share, and with ``n_lines`` and ``n_dropped``.

    Lines are cut at U+000A.  A line of at least ``min_length`` characters (stripped, A-Z
    lower-cased) that ``min_documents`` or more documents hold stays only in the one with
    the largest ``doc_id``, every time it occurs there.  Null and empty texts are one empty
    line.  Rows without a ``doc_id`` are not counted and keep all lines; rows that
    repeat a ``doc_id`` count as one document.  Other columns are kept as they are,
    except ones named ``n_lines`` and ``n_dropped``, which are replaced.
    """
    whole = documents.select(F.struct("*").alias("row"), "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lines = saved(long_lines(whole.where("doc_id is not null"), min_length))
    edges = lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    edges = sorted({int(e) for e in edges}, reverse=True)
    runs = LineRuns()
    for upper, lower in zip([None, *edges], [*edges, None]):
        inside = F.lit(True) if upper is None else F.col("doc_id") <= upper
        runs.add(lines.where(inside if lower is None else inside & (F.col("doc_id") > lower)))
    dropped = (join_unique(lines, runs.shared(min_documents), ["hash"]).where("doc_id <> last_doc")
               .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("at")).alias("dropped_lines")))
    rows = whole.withColumn("text_key", F.xxhash64("text")).join(dropped, ["doc_id", "text_key"], "left")

    def without(all_lines: Column) -> Column:
        """The stretches of lines between dropped ones, joined."""
        cuts = F.concat(F.array(F.lit(-1)), F.col("dropped_lines"), F.array(F.size(all_lines)))
        return F.array_join(_let(cuts, lambda c: F.flatten(F.transform(
            F.sequence(F.lit(0), F.size(c) - 2),
            lambda k: F.slice(all_lines, F.get(c, k) + 2, F.get(c, k + 1) - F.get(c, k) - 1)))), "\n")

    return (rows.withColumn("n_lines", F.size(F.split("text", "\n")).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size("dropped_lines"), F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(_let(F.split("text", "\n"), without)))
            .select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c not in ("n_lines", "n_dropped")),
                    "n_lines", "n_dropped"))
