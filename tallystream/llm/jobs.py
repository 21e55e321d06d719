"""Named jobs over the tables of a data folder: each returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm import (benchmark_match, bpe_backtrack, context_tree, cotraining, infill, jaccard_join, license_align, line_runs,
                             quality_ledger, sorted_lists, suffix_repeats, token_planes)
from tallystream.session import scratch_path
from tallystream.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the current policy for every document."""
    rows = quality_ledger.apply_policy(quality_ledger.ledger(read_table(spark, sf_dir, "documents")), "prose-1")
    base = F.col("failed_rules").bitwiseAND(quality_ledger.mask(quality_ledger.BASE_RULES)) != 0
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base.alias("base_failed"), "kept", "failed_rules")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_groups(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document belong to passages of benchmark items, and which items."""
    found = benchmark_match.find_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Position, length and checksum of each document in token files written from all texts."""
    path = scratch_path(spark, "token-files")
    token_planes.write_token_files(read_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"), path)
    return token_planes.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines of each document many others share, and the digest of what is left."""
    kept = line_runs.drop_shared_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids, and of the text that they decode to."""
    file = tokenizer_path("byte_bpe_50k.json")
    decoded = bpe_backtrack.decode_ids(bpe_backtrack.encode_texts(read_table(spark, sf_dir, "documents"), file), file)
    return decoded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in passages that occur elsewhere, and the digest of the rest."""
    kept = suffix_repeats.drop_repeated_passages(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model and word-frequency scores of all documents; about one in seven is held out from learning."""
    docs = read_table(spark, sf_dir, "documents")
    return context_tree.score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is good, and whether it is kept."""
    return cotraining.classify(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices of each document, with their number and the best covered one."""
    found = license_align.scan_licences(read_table(spark, sf_dir, "documents"))
    best = F.array_max(F.transform("notices", lambda n: F.struct(n["coverage"], n["licence"])))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), best["licence"].alias("licence"),
                        best["coverage"].alias("coverage"), "notices")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth embedding."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return sorted_lists.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


def infill_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document is cut to have its middle filled in, and digests of the example and of the text restored from it."""
    made = infill.restore(infill.fill_in_middle(read_table(spark, sf_dir, "documents")))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
