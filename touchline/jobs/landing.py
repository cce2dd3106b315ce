"""Ingest API responses into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index

from touchline.plans import bronze, landing
from touchline.schemas import FOLDER_KEYS, FOLDER_COLUMNS, SEASON_KEYS
from touchline.sources.lake import Lake
from touchline.sources.scopes import Touched
from touchline.workspace import run_in_parallel, materialize

_LEDGER_SCHEMA = {
    **FOLDER_COLUMNS,
    "file": "string",
    "object_key": "string",
    "pull_id": "bigint",
}


def land_pulls(lake: Lake, pulls_df: DataFrame, keep_retries: bool = False) -> None:
    """Wrap valid responses in envelopes and append them to bronze; log other calls as rejected.

    Bronze is immutable: pulls whose id or object key already exists are skipped, whether a batch
    or a streaming job wrote them.
    """
    pulls_df = lake.scope.of(pulls_df)
    classified_df = materialize(landing.classify_pulls(pulls_df)).rows

    def append_to_bronze() -> None:
        new_df = landing.select_pulls_to_land(classified_df, keep_retries)
        if lake.bronze.exists():
            existing_df = _get_stored_snapshot_keys(lake, classified_df)
            new_df = new_df.join(existing_df, "object_key", "anti").join(
                existing_df, "pull_id", "anti"
            )
        lake.bronze.append(landing.build_envelopes(pulls_df, new_df))

    rejected_df = landing.get_rejected_pulls(classified_df)
    run_in_parallel(
        lake.spark,
        append_to_bronze,
        lambda: lake.rejected_pulls.append_missing(rejected_df, ["pull_id"]),
    )


def _get_stored_snapshot_keys(lake: Lake, partitions_df: DataFrame) -> DataFrame:
    """Return the object key and pull id of every snapshot in the given bronze partitions.

    A narrow ledger table indexes each file's keys, so each file is read at most once. The file
    listing is the source of truth, so an interrupted run cannot leave the result out of sync
    with bronze.
    """
    file_keys = [*FOLDER_KEYS, "file"]
    ledger = lake.running_table(
        "bronze/ledger", _LEDGER_SCHEMA, [*file_keys, "object_key"], bucketed=True
    )
    listing_df = (
        lake.bronze.within(Touched.by(partitions_df))
        .listing()
        .join(partitions_df, FOLDER_KEYS, "semi")
    )
    listing_df = materialize(
        listing_df.withColumn("file", substring_index("path", "/", -1))
    ).rows

    unindexed_df = listing_df.join(
        ledger.matching(listing_df.select(SEASON_KEYS)), file_keys, "anti"
    )
    if paths := [path for (path,) in unindexed_df.select("path").collect()]:
        ledger.merge(
            lake.bronze.read_files(paths).withColumns(landing.extract_document_ids())
        )
    return ledger.matching(listing_df.select(SEASON_KEYS)).join(
        listing_df, file_keys, "semi"
    )


def read_bronze_snapshots(lake: Lake, dt: str | None = None) -> DataFrame:
    """Read the bronze snapshots for `dt`, defaulting to each season's latest date."""
    return landing.documents_to_snapshots(
        lake.bronze.read(bronze.get_source_days(lake.bronze.folders(), dt))
    )
