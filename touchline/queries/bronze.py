"""Queries on API calls, raw snapshots, staged rows and object listings."""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.landing import land_pulls
from touchline.plans import bronze, catalog, landing, payload_audits, staging
from touchline.queries import inputs
from touchline.schemas import FOLDER_KEYS
from touchline.sources.lake import Lake
from touchline.sources.tables import read_table


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land successful API responses in bronze and list the stored documents.

    Bronze stores the raw responses so that downstream layers can be rebuilt without calling the
    provider again. One row per snapshot; failed calls go to the reject log.
    """
    lake = Lake.fresh(spark)
    land_pulls(lake, inputs.read_pulls(spark, data_dir))
    return landing.extract_document_metadata(lake.bronze.read()).select(
        "object_key", *FOLDER_KEYS, "endpoint", "status", "fetched_at_utc", "item_count"
    )


def rejected_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected API calls with the reason and the start of the response body.

    One row per failed call. Use it to diagnose a season with stale or missing bronze data.
    """
    return landing.get_rejected_pulls(
        landing.classify_pulls(inputs.read_pulls(spark, data_dir))
    )


def seasons_to_repull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each season's API calls returned usable data for a silver build.

    One row per season with its last call, last landed response, last non-empty response and a
    `verdict`. Seasons with any verdict other than 'ok' should be pulled again.
    """
    return landing.summarise_pull_status(inputs.read_pulls(spark, data_dir))


def pull_scope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items in each response that do not match the requested league, season or status.

    Items are partitioned by request parameters, so a provider that ignores a filter would add
    unrelated matches to a season. One row per call with a response.
    """
    return payload_audits.audit_pull_scope(inputs.read_pulls(spark, data_dir))


def snapshot_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bronze object can be decoded and where its items are in the payload.

    One row per object with its envelope shape and item counts. Check it before a rebuild or when
    the provider changes its format.
    """
    return payload_audits.audit_decoding(inputs.read_snapshots(spark, data_dir))


def snapshot_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bronze payloads and items that would fail a strict silver build.

    One row per empty or unparsable body, non-object item or item with a fractional value in an
    integer field, across all dates.
    """
    return bronze.extract_errors(bronze.decode(inputs.read_snapshots(spark, data_dir)))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field paths and JSON types in bronze items to detect schema drift.

    A renamed or retyped field would otherwise only appear as nulls in silver. One row per path and
    type, with its first-seen and last-seen dates.
    """
    return payload_audits.profile_fields(inputs.read_snapshots(spark, data_dir))


def flatten_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and cast the items of every snapshot, preserving source lineage.

    Rows are not deduplicated, so the result contains every version received for each fixture.
    """
    return bronze.items(bronze.decode(inputs.read_snapshots(spark, data_dir)))


def type_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged string columns to the silver types.

    One row per staged item. Unparsable numbers and dates become null, and `has_fraction` flags the
    rows that a strict build would reject.
    """
    return staging.cast_staged_rows(read_table(spark, data_dir, "staged_fixtures"))


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values that casting would coerce to null.

    Casting never raises on unparsable text, so these losses are otherwise silent. One row per
    season and column, with an example value.
    """
    return staging.count_coercion_losses(read_table(spark, data_dir, "staged_fixtures"))


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged rows, keeping the latest version per fixture and day.

    Fixtures repeat across a day's snapshots. Each row also reports the number of versions and
    whether they conflicted.
    """
    return staging.get_latest_versions(read_table(spark, data_dir, "staged_fixtures"))


def latest_bronze_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each season's latest well-formed bronze date partition in the object listing.

    This is the partition a silver build would read. One row per season, including a count of the
    objects that builds always ignore.
    """
    return catalog.get_latest_bronze_days(read_table(spark, data_dir, "lake_objects"))


def latest_table_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the silver and feature partitions that readers select, and check their completeness.

    Readers select the partition whose name sorts last, so a manually created or partially written
    one can shadow valid data. `readable_dt` identifies the fallback partition.
    """
    return catalog.get_latest_table_days(read_table(spark, data_dir, "lake_objects"))


def layer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report layer freshness and the next job to run for each season.

    One row per season with each layer's latest partition date and the bytes still used by older
    partitions.
    """
    return catalog.compute_freshness(read_table(spark, data_dir, "lake_objects"))
