"""Input readers shared across queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.sizing import ensure_min_partitions
from touchline.plans import silver
from touchline.sources.tables import read_silver_as_stored, read_table


def today() -> str:
    """Return the current UTC date in ISO format, used as the default run date."""
    return datetime.now(UTC).date().isoformat()


def read_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API call log with enough partitions to parse it on all cores."""
    return ensure_min_partitions(read_table(spark, data_dir, "api_pulls"))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze snapshots with enough partitions to parse them on all cores."""
    return ensure_min_partitions(read_table(spark, data_dir, "bronze_snapshots"))


def read_silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all date partitions of the silver table."""
    return read_table(spark, data_dir, "silver_fixtures")


def read_current_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each season's latest silver partition."""
    return silver.get_current_rows(read_silver_history(spark, data_dir))


def read_current_silver_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `read_current_silver`, for jobs that detect columns missing from a partition's files."""
    return silver.get_current_rows(read_silver_as_stored(spark, data_dir))


def read_finished_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read current full-time fixtures that have a score."""
    return silver.filter_finished(read_current_silver(spark, data_dir))


def read_valid_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read current full-time fixtures with an id, kick-off time, score and two distinct teams."""
    return silver.filter_valid_matches(read_current_silver(spark, data_dir))
