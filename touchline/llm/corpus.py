"""Corpus table schemas and shared helpers for reading and filtering documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64

from touchline.operators.sizing import broadcast_if_small
from touchline.session import apply_runtime_defaults

# Words are delimited by ASCII whitespace, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sentinel that sorts documents with a null ID last.
MAX_DOC_ID = 2**63 - 1

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `conversations` from `data_dir`."""
    return (
        apply_runtime_defaults(spark)
        .read.schema(_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_hash() -> Column:
    """Return the `text_hash` column, which distinguishes rows with a duplicate or null `doc_id`."""
    return xxhash64(text_or_empty()).alias("text_hash")


def select_texts(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` with nulls replaced by empty strings, and any `extra_cols`."""
    conf = apply_runtime_defaults(docs_df.sparkSession).conf
    if conf.get(_ARROW_BATCH_BYTES, None) is None:
        # Lower Spark's 64 MB default, since the JVM and the worker each hold several batch copies.
        conf.set(_ARROW_BATCH_BYTES, str(8 << 20))
    return docs_df.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_cols
    )


def count_text_bytes(docs_df: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def anti_join_docs(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the rows of `docs_df` whose (`doc_id`, `text_hash`) is not in `rejected_df`.

    Rows are unchanged. If the rejected keys are measured as small enough to broadcast, the
    document text is not shuffled.
    """
    return _join_on_doc_key(docs_df, rejected_df, "anti")


def semi_join_docs(docs_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the rows of `docs_df` whose (`doc_id`, `text_hash`) is in `selected_df`."""
    return _join_on_doc_key(docs_df, selected_df, "semi")


def _join_on_doc_key(docs_df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    join_key = struct(col("doc_id").cast("bigint").alias("doc_id"), text_hash())
    keyed_df = docs_df.select(struct("*").alias("row"), join_key.alias("key"))
    keys_df = broadcast_if_small(
        lookup_df.select(struct("doc_id", "text_hash").alias("key")).distinct()
    )
    return keyed_df.join(keys_df, "key", how).select("row.*")
