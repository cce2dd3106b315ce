"""Queries that run the corpus operators on full tables, given a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad, sha2, size

from touchline.llm import recipe
from touchline.llm.corpus import read_corpus_table
from touchline.llm.decontamination import flag_contaminated
from touchline.llm.line_dedup import remove_repeated_lines
from touchline.llm.quality_rules import evaluate_quality
from touchline.llm.simhash import cluster_by_simhash
from touchline.llm.substring_dedup import remove_repeated_words
from touchline.llm.suffix_dedup import remove_repeated_bytes


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and summarize each document's result."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest training examples."""
    docs = _read_documents(spark, data_dir)
    model = recipe.train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return model.score(docs).select(
        "doc_id",
        recipe.held_out().alias("held_out"),
        "score",
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences seen in earlier documents and summarize each document's result."""
    return remove_repeated_words(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document."""
    return recipe.write_and_summarize_tokens(_read_documents(spark, data_dir)).drop(
        "folder"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_documents(spark, data_dir), benchmark)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    return remove_repeated_lines(_read_documents(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its cluster's smallest id (Hamming distance <= 2)."""
    return cluster_by_simhash(_read_documents(spark, data_dir)).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its cleaned text and whether it passes the filter."""
    return evaluate_quality(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with round-robin source weights of 1, 2 and 3."""
    return recipe.build_weighted_mix(_read_documents(spark, data_dir)).report()


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
