"""Queries that build, maintain and read the silver layer."""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.silver import (
    build_silver,
    merge_updates,
    refresh_silver,
    store_samples,
)
from touchline.jobs.tasks import read_requested_partitions, run_silver_tasks
from touchline.plans import bronze, history
from touchline.queries import inputs
from touchline.schemas import FIXTURE_KEYS, FIXTURE_STATE_COLUMNS
from touchline.sources.lake import Lake
from touchline.sources.tables import read_table


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from each season's latest bronze partition.

    Items are flattened, cast and deduplicated to the latest record per fixture. Invalid records are
    quarantined and every partition gets a CSV sample. Returns the stored rows, one per season and
    fixture.
    """
    lake = Lake.fresh(spark)
    build_silver(
        lake, bronze.filter_to_source_days(inputs.read_snapshots(spark, data_dir))
    )
    return lake.silver.read()


def silver_season_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the requested silver builds with strict validation and report each outcome.

    A task may specify a bronze date to backfill history. A failure in one task does not affect the
    others. Returns one row per task.
    """
    tasks = read_table(spark, data_dir, "season_tasks")
    return run_silver_tasks(
        Lake.fresh(spark), inputs.read_snapshots(spark, data_dir), tasks
    )


def silver_refresh_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, refresh it from bronze and return each partition's control totals.

    Partitions with the same date are overwritten, newer dates are added and all others are kept, so
    the refresh is idempotent. Returns one row per partition.
    """
    return refresh_silver(
        _create_lake_with_silver(spark, data_dir),
        inputs.read_snapshots(spark, data_dir),
    )


def requested_season_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and read back only the partitions requested by tasks.

    A task without a date defaults to the season's latest partition. All other partitions are
    pruned, and requests with no matching partition are reported.
    """
    tasks = read_table(spark, data_dir, "season_tasks")
    return read_requested_partitions(_create_lake_with_silver(spark, data_dir), tasks)


def silver_upsert_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert polled updates into current silver and report each fixture's merge action.

    This keeps results current between full loads. Only updates fetched after the season's silver
    partition date are applied. Returns one row per fixture in the merged table.
    """
    updates = read_table(spark, data_dir, "fixture_updates")
    merged = merge_updates(
        Lake.fresh(spark), inputs.read_current_silver(spark, data_dir), updates
    )
    return merged.select(*FIXTURE_KEYS, *FIXTURE_STATE_COLUMNS, "venue_name", "action")


def csv_sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 50 rows of each current partition as CSV and read them back.

    Samples let users inspect a partition without Spark. The round trip shows that quotes, line
    breaks and long ids are preserved.
    """
    samples = Lake.fresh(spark).silver_samples
    store_samples(samples, inputs.read_current_silver(spark, data_dir))
    return samples.read()


def silver_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each season's two latest silver snapshots.

    Returns one row per added, removed or changed fixture. `result_revised` flags the changes that
    invalidate stored labels.
    """
    return history.diff_latest_folders(inputs.read_silver_history(spark, data_dir))


def fixture_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write an SCD Type 2 fixture table from the daily silver snapshots.

    Most fixtures do not change from day to day, so one row per version with its validity range
    holds the same history in far less space.
    """
    versions = history.build_fixture_versions(
        inputs.read_silver_history(spark, data_dir)
    )
    return Lake.fresh(spark).result_table("silver/versions").write(versions)


def _create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.fresh(spark)
    lake.silver.replace(inputs.read_silver_history(spark, data_dir))
    return lake
