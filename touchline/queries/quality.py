"""Data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.reports import report_silver, track_coverage, validate_silver
from touchline.plans import (
    bronze,
    features,
    history,
    quality,
    sketches,
    updates,
    validation,
)
from touchline.queries import inputs
from touchline.schemas import FIXTURE_KEYS
from touchline.sources.lake import Lake
from touchline.sources.tables import read_table, read_table_as_stored

FIXTURE_TABLES = ("silver_fixtures", "staged_fixtures", "fixture_updates")


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality report for current silver and return its summary.

    One row per season with counts, goal statistics and null rates for the required columns. The
    most frequent statuses and three sample rows are written alongside it.
    """
    return report_silver(
        Lake.fresh(spark), inputs.read_current_silver_as_stored(spark, data_dir)
    ).summary


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each fixture table for required columns that are missing or contain nulls.

    Features and labels depend on these eight columns. A missing column is reported without raising
    an error. One row per table and column.
    """
    tables = {
        name: read_table_as_stored(spark, data_dir, name) for name in FIXTURE_TABLES
    }
    return quality.required_columns(tables)


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each season's ten most frequent combinations of reported season and status.

    Use it to spot rows in the wrong season partition and misspelt statuses, since only the exact
    status 'FT' counts as finished.
    """
    return quality.status_counts(
        inputs.read_current_silver(spark, data_dir), ["season"]
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every form feature per season.

    One row per season and feature with nulls, spread and exact quartiles, to catch outliers before
    they reach a model.
    """
    return quality.form_profile(
        features.build_feature_table(inputs.read_current_silver(spark, data_dir))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each form feature's distribution drift from the previous season.

    One row per season and feature with both means and the Kolmogorov-Smirnov distance. A large
    distance is a reason to retrain.
    """
    return quality.form_drift(
        features.build_feature_table(inputs.read_current_silver(spark, data_dir))
    )


def result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the polled updates that corrected or retracted a full-time result.

    One row per change with the old and new scores and the hours since kick-off, which show how long
    results take to become final.
    """
    return updates.corrections(read_table(spark, data_dir, "fixture_updates"))


def fixture_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split current silver into clean and quarantine tables, and list the rule violations.

    Invalid rows, such as a team playing itself, raise no error but distort form. One row per
    fixture and violated rule.
    """
    _, quarantined = validate_silver(
        Lake.fresh(spark), inputs.read_current_silver(spark, data_dir)
    )
    return quarantined.selectExpr(*FIXTURE_KEYS, "explode(rules) AS rule")


def duplicate_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches that are duplicated under different fixture ids.

    Deduplication by id misses them, and form would count them twice. One row per record in a
    duplicate group, with the group's canonical id.
    """
    return validation.duplicates(inputs.read_current_silver(spark, data_dir))


def schedule_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each season's fixtures with a full home-and-away schedule.

    Missing pairings suggest a truncated pull; repeated ones suggest a cup or duplicates.
    One row per season.
    """
    return validation.schedule_gaps(inputs.read_current_silver(spark, data_dir))


def checks_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each season's checks across date partitions and flag drops in row count.

    A season's row count should never decrease, so a drop suggests a bad pull. One row per partition.
    """
    return history.compute_folder_checks(inputs.read_silver_history(spark, data_dir))


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile current silver against the latest bronze date partition.

    One row per season, covering fixtures that exist in only one layer or differ between the two.
    This shows what a rebuild would change.
    """
    decoded = bronze.decode(
        bronze.filter_to_source_days(inputs.read_snapshots(spark, data_dir))
    )
    return quality.reconciliation(
        bronze.build_silver_rows(decoded), inputs.read_current_silver(spark, data_dir)
    )


def approx_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate summary statistics for the full silver history.

    Uses fixed-size sketches in a single pass. One row per season and one overall.
    """
    return sketches.build_silver_overview(inputs.read_silver_history(spark, data_dir))


def approx_update_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct fixtures polled, using stored monthly sketches.

    Sketches are mergeable, so the running total never rescans old polls. One row per league and month.
    """
    return track_coverage(
        Lake.fresh(spark), read_table(spark, data_dir, "fixture_updates")
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of update arrival delay for each league.

    The quantiles indicate how long to wait after a match before building features. One row per
    league and one overall.
    """
    return sketches.estimate_delay_quantiles(
        read_table(spark, data_dir, "fixture_updates")
    )
