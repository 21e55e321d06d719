"""The corpus pipeline: from raw documents to token ids, in stages that can be run again one by one.

Each stage takes the documents that the one before kept and returns documents with the same
columns; the last one returns the token ids.  Between stages the documents are written as Parquet.

Documents need a ``doc_id`` and a ``text``, and for the classifier ``lang`` and ``source``; other columns are carried along, whatever their names.  A row without an id
is left out by every stage, since no decision about it could be carried out.  Rows that repeat an id are one
document to the stages, kept or dropped together; the near-duplicate stage keeps one row of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm import benchmark_match, bpe_backtrack, cotraining, jaccard_join, line_runs
from tallystream.llm.graph import saved
from tallystream.llm.jobs import tokenizer_path
from tallystream.session import scratch_path
from tallystream.sources.tables import read_table
from tallystream.state.versions import VersionedTable


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` that have an id which ``ids`` doesn't hold."""
    return docs.where("doc_id is not null").join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return without(docs, cotraining.classify(docs, read_table(spark, sf_dir, "labels")).where("not kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long lines that many of them share; ``n_chars``, if there is one, follows the text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.where("doc_id is not null").select("doc_id", "text", F.struct(F.lit(0).alias("-"), *others).alias("other columns"))
    kept = line_runs.drop_shared_lines(packed)
    columns = {c: F.col("other columns").getField(c) for c in others} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in others:
        columns["n_chars"] = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return kept.select(*(columns[c].alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies, and all documents without words."""
    copies = saved(jaccard_join.similar_groups(docs).where("doc_id <> component_id").select("doc_id").distinct())
    kept = without(docs, copies)
    # Few ids repeat, so only their rows are compared.
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    return without(kept, repeated).union(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return without(docs, benchmark_match.find_items(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)``: each text as little-endian unsigned 32-bit token ids."""
    ids = bpe_backtrack.encode_texts(docs.where("doc_id is not null"), tokenizer_path("byte_bpe_50k.json"))
    return ids.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("shared_lines", drop_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """All stages, applied to the documents of a data folder.

    With ``out_dir`` the stages are written there, and a run that was stopped goes on after the last stage that was finished.
    """
    docs, out_dir = read_table(spark, sf_dir, "documents"), out_dir or scratch_path(spark, "corpus")
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{out_dir}/{name}")
        if not table.has(0):
            table.commit(stage(spark, docs, sf_dir), 0)
        docs = table.read(0)
    return docs
