"""Run per-season tasks in a single Spark job, with strict skip and failure rules.

Tasks are rows of `task_id`, `league`, `season`, `dt` and `requested_at`. Each is evaluated
independently: a failure is reported in the returned DataFrame and does not stop other tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit, xxhash64, zeroifnull

from touchline.functions.coercion import parse_utc_timestamp
from touchline.functions.instants import format_utc_date
from touchline.jobs.features import publish_features
from touchline.jobs.silver import build_silver
from touchline.operators.sizing import broadcast_if_small
from touchline.plans import bronze, silver
from touchline.plans.features import build_feature_table
from touchline.schemas import FOLDER_KEYS, SEASON_KEYS
from touchline.sources.lake import Lake
from touchline.workspace import materialize


def create_tasks(
    seasons_df: DataFrame, run_date: str, dt: str | None = None
) -> DataFrame:
    """Create one task per distinct league and season, targeting `dt` or else the latest date."""
    return (
        seasons_df.select(SEASON_KEYS)
        .distinct()
        .select(
            xxhash64(*SEASON_KEYS).alias("task_id"),
            *SEASON_KEYS,
            lit(dt).cast("string").alias("dt"),
            parse_utc_timestamp(lit(run_date)).alias("requested_at"),
        )
    )


def run_silver_tasks(
    lake: Lake, snapshots_df: DataFrame, tasks_df: DataFrame
) -> DataFrame:
    """Build each distinct requested silver partition once, and return one report row per task.

    The `outcome` is 'no_bronze', 'failed' (any error in the partition), 'no_items' or 'written'.
    """
    object_counts = materialize(
        snapshots_df.groupBy(FOLDER_KEYS).agg(count("*").alias("object_count"))
    )
    resolved_df = _resolve_task_partitions(
        tasks_df, bronze.get_latest_days(object_counts.rows)
    )
    requested_df = silver.filter_to_folders(
        snapshots_df, resolved_df.select(FOLDER_KEYS).distinct()
    )
    report_df = build_silver(lake, requested_df, strict=True).join(
        object_counts.rows, FOLDER_KEYS
    )
    return resolved_df.join(report_df, FOLDER_KEYS, "left").selectExpr(
        "task_id",
        *SEASON_KEYS,
        "dt AS source_dt",
        "zeroifnull(object_count) AS object_count",
        "coalesce(outcome, 'no_bronze') AS outcome",
        "zeroifnull(rows_written) AS rows_written",
    )


def run_feature_tasks(
    lake: Lake, silver_df: DataFrame, tasks_df: DataFrame
) -> DataFrame:
    """Write each requested season's features, partitioned by UTC request date, and report per task.

    The `outcome` is 'no_silver', 'failed' (a full-time row lacks a score) or 'written'. A season
    is computed once, even with multiple run dates. `rows_stored` is read back from the output.
    """
    has_missing_score = bool_or(
        silver.is_full_time(silver_df) & ~expr(silver.HAS_SCORE_FILTER)
    ).alias("fails")
    stats_df = silver_df.groupBy(FOLDER_KEYS).agg(
        has_missing_score, count("*").alias("count")
    )
    season_stats = materialize(stats_df, largest=zeroifnull(F.max("count")))
    season_outcomes_df = season_stats.rows.selectExpr(
        *SEASON_KEYS, "dt AS silver_dt", "IF(fails, 'failed', 'written') AS outcome"
    )
    task_outcomes_df = materialize(
        tasks_df.select(
            "task_id", *SEASON_KEYS, format_utc_date("requested_at").alias("dt")
        )
        .join(broadcast_if_small(season_outcomes_df), SEASON_KEYS, "left")
        .fillna({"outcome": "no_silver"})
    ).rows

    partitions = materialize(
        task_outcomes_df.where("outcome = 'written'").select(FOLDER_KEYS).distinct()
    )
    requested_df = silver_df.join(partitions.for_join(), SEASON_KEYS, "semi")
    features_df = build_feature_table(
        requested_df, at_most=2 * season_stats.metrics["largest"]
    )
    publish_features(
        lake,
        features_df.drop("dt").join(partitions.for_join(), SEASON_KEYS),
        partitions.rows,
    )

    row_counts_df = (
        lake.features.read_columns([], partitions.rows).groupBy(FOLDER_KEYS).count()
    )
    return task_outcomes_df.join(row_counts_df, FOLDER_KEYS, "left").selectExpr(
        "task_id",
        *SEASON_KEYS,
        "silver_dt",
        "dt AS run_dt",
        "outcome",
        "zeroifnull(count) rows_stored",
    )


def read_requested_partitions(lake: Lake, tasks_df: DataFrame) -> DataFrame:
    """Read the silver partitions requested in `tasks_df`, without opening other partitions' files.

    Tasks with no matching partition are written to the `unmatched_requests` report.
    """
    partitions = materialize(lake.silver.folders())
    resolved_df = _resolve_task_partitions(
        tasks_df, silver.latest_folders(partitions.rows)
    )
    unmatched_df = resolved_df.join(partitions.for_join(), FOLDER_KEYS, "anti")
    lake.result_table("reports/unmatched_requests").write(unmatched_df)
    return lake.silver.read(resolved_df)


def _resolve_task_partitions(tasks_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Resolve each task's partition to its `dt`, falling back to the season's latest date."""
    defaults_df = broadcast_if_small(latest_df.withColumnRenamed("dt", "latest_dt"))
    return tasks_df.join(defaults_df, SEASON_KEYS, "left").selectExpr(
        "task_id", *SEASON_KEYS, "coalesce(nullif(dt, ''), latest_dt) AS dt"
    )
