"""Streaming jobs that update the bronze and silver layers as pulls and snapshots arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from touchline.jobs.landing import land_pulls
from touchline.jobs.silver import quarantine_faults
from touchline.operators.sizing import ensure_min_partitions
from touchline.plans import bronze, landing
from touchline.schemas import FOLDER_KEYS
from touchline.sources import files
from touchline.sources.files import Commit
from touchline.sources.lake import Lake
from touchline.sources.scopes import Touched
from touchline.streaming.runner import for_each_batch
from touchline.workspace import cached, run_in_parallel


def keep_bronze(lake: Lake, pulls: DataFrame) -> DataStreamWriter:
    """Ingest each valid pull once, including retries, and log each rejected pull once."""
    return for_each_batch(
        lake,
        "bronze",
        pulls,
        lambda batch_df, _: land_pulls(
            lake, ensure_min_partitions(batch_df), keep_retries=True
        ),
    )


def pull_outcomes(lake: Lake) -> DataFrame:
    """Return each pull's ingestion outcome, read from bronze and the reject log."""
    landed_df = landing.extract_document_metadata(lake.bronze.read()).withColumn(
        "outcome", lit("landed")
    )
    outcomes_df = landed_df.unionByName(
        lake.rejected_pulls.read(), allowMissingColumns=True
    )
    return outcomes_df.select(
        "pull_id", *FOLDER_KEYS, "outcome", "item_count", "detail"
    )


def stream_bronze_snapshots(lake: Lake) -> DataFrame:
    """Stream the lake's bronze table as snapshots, to run `keep_silver` downstream of ingestion."""
    return landing.documents_to_snapshots(lake.bronze.stream())


def keep_silver(lake: Lake, snapshots_df: DataFrame) -> DataStreamWriter:
    """Upsert items from incoming snapshots into their daily silver partitions."""
    table = lake.silver_with_provenance
    journal_commits: list[Commit] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A batch starts only after the previous one commits, so older journal entries can be deleted.
        while journal_commits and journal_commits[0].number < batch_id:
            files.delete_commit(lake.spark, journal_commits.pop(0))
        with cached(bronze.decode(ensure_min_partitions(batch_df))) as decoded_df:
            run_in_parallel(
                lake.spark,
                lambda: table.replace(
                    _merge_affected_partitions(
                        lake, decoded_df, batch_id, journal_commits
                    )
                ),
                lambda: quarantine_faults(lake, bronze.extract_errors(decoded_df)),
            )

    return for_each_batch(
        lake, "silver", bronze.filter_dated_snapshots(snapshots_df), process_batch
    )


def _merge_affected_partitions(
    lake: Lake, decoded_df: DataFrame, batch_id: int, journal_commits: list[Commit]
) -> DataFrame:
    """Return the merged rows for the partitions affected by a batch.

    An overwrite deletes a partition before its replacement is in place, so a crash in between
    would lose rows from earlier batches. Merged rows therefore go to a write-ahead journal first,
    from which a replay recovers. Any commit written here is appended to `journal_commits`.
    """
    journal_dir = lake.path("streams/silver/merged")
    commit = files.get_latest_commit(lake.spark, journal_dir)
    if commit is None or commit.number != batch_id:
        table = lake.silver_with_provenance.within(Touched.by(decoded_df))
        if not table.exists():
            return bronze.build_silver_rows(decoded_df)
        merged_df = bronze.build_silver_rows(
            decoded_df, stored=table.read(bronze.items(decoded_df))
        )
        commit = files.write_commit(merged_df, journal_dir, batch_id, "merged")
        journal_commits.append(commit)
    return lake.spark.read.parquet(commit.path)
