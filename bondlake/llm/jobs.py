"""The corpus operators applied to a folder of tables: one function (spark, folder) -> DataFrame each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.llm import byte_pairs, fingerprints, languages, licences, likelihood, near_copies, packing, phrases, quality, repeats


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again, as digests."""
    ranks = byte_pairs.read_ranks(ranks_file or tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_pairs.round_trip(_documents(spark, root), ranks)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share at least 85% of their three-word shingles."""
    return near_copies.group_near_copies(_documents(spark, root))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language from its words."""
    return languages.identify(_documents(spark, root)).select("doc_id", "held_out", "lang_pred", "score", "switches")


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them."""
    return fingerprints.compare_edited(_documents(spark, root))


def packed_sequences(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Pack every document's tokens into training sequences of 1024."""
    ranks = byte_pairs.read_ranks(ranks_file or tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.pack(_documents(spark, root), ranks)


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove from every document the passages of 100 bytes or more that stand earlier in the corpus."""
    return repeats.remove_repeats(_documents(spark, root)).drop("kept_text")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by its own text and its host's boilerplate, and digest what is left of it."""
    return quality.judge(_documents(spark, root)).withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by how well a network trained on all of them predicts its words."""
    return likelihood.score_documents(_documents(spark, root))


def stated_licences(spark: SparkSession, root: str) -> DataFrame:
    """Find the licences that every document states."""
    return licences.scan_licences(_documents(spark, root))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Find the documents that repeat ten words or more of a benchmark item."""
    found = phrases.contamination(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near",
    )
