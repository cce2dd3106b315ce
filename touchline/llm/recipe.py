"""Corpus-specific settings and helpers shared by the queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit

from touchline.llm.mixing import SourceMix, assign_round_robin_weights, mix_sources
from touchline.llm.token_files import read_token_files, write_token_files
from touchline.llm.toxicity import ToxicityModel, fit_toxicity
from touchline.workspace import unique_dir_path

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def held_out() -> Column:
    """Return whether a `doc_id` is in the one-third holdout set used to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the held-out labels."""
    return fit_toxicity(docs, labels.where(~held_out()))


def build_weighted_mix(docs: DataFrame) -> SourceMix:
    """Build a mix the size of `docs`, assigning `SOURCE_WEIGHTS` to the sources round-robin."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def write_and_summarize_tokens(
    docs: DataFrame, parent_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a new `folder` and read back each document's location and CRC-32.

    The folder is created under `parent_dir`, which defaults to the shared directory. The tokenizer
    is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = unique_dir_path(docs.sparkSession, "tokens", parent_dir)
    write_token_files(docs, output_dir, tokenizer_path, EOS_TOKEN_ID)
    tokens_df = read_token_files(docs.sparkSession, output_dir)
    return tokens_df.withColumns(
        {"ids_crc32": crc32("ids"), "folder": lit(output_dir)}
    ).drop("ids")
