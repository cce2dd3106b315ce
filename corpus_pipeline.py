"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input schema.

    spark-submit corpus_pipeline.py DATA OUT
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import recipe
from touchline.llm.corpus import read_corpus_table
from touchline.llm.decontamination import drop_contaminated
from touchline.llm.simhash import drop_near_duplicates
from touchline.session import create_session
from touchline.sources import files
from touchline.workspace import unique_dir_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on their `labels`. Empty texts are kept."""
    model = recipe.train_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs, recipe.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from `benchmark`. Empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight. A document appears up to three times, with its original ID."""
    return recipe.build_weighted_mix(docs).documents()


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write all rows to token files and return each row's offset, checksum and output directory.

    Files go to a new subdirectory of `out`, which defaults to the shared directory. An empty text
    is encoded as a single end-of-document token.
    """
    return recipe.write_and_summarize_tokens(docs, out)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result in the shared directory."""
    *_, tokens_df = run_stages(spark, sf_dir, unique_dir_path(spark, "corpus")).values()
    return tokens_df


def run_stages(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, DataFrame]:
    """Write stage outputs and token files to `folder` and return the reloaded outputs by stage.

    Stages committed by a previous run are skipped, so `folder` must not be reused for a different
    input. Partial output from an interrupted stage is ignored, and all downstream stages rerun too.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    results = {}
    resuming = True
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        commit = files.get_latest_commit(spark, path) if resuming else None
        if commit is None:
            resuming = False
            stage_fn = partial(encode, out=folder) if stage is encode else stage
            stage_df = stage_fn(spark, docs, sf_dir)
            commit = files.write_commit(
                stage_df, path, files.next_commit_number(spark, path), "rows"
            )
        docs = results[name] = spark.read.parquet(commit.path)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, then print per-stage row counts and the token file location."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument(
        "out", help="folder for stages and token files; name it again to resume"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session()
    for name, stage_df in run_stages(spark, args.data, args.out).items():
        print(f"{name}: {stage_df.count()} rows")
    if first_row := stage_df.first():
        print(f"token files: {first_row.folder}")


if __name__ == "__main__":
    main()
