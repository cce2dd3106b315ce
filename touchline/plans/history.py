"""Change tracking across daily silver folders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    struct,
    when,
)

from touchline.functions.outcomes import over_line
from touchline.operators.changes import (
    change_kind,
    differing_columns,
    differs,
    pair_versions,
)
from touchline.operators.sizing import reorder_sort_keys, broadcast_if_small
from touchline.plans.silver import (
    FULL_TIME_FILTER,
    HAS_SCORE_FILTER,
    build_folder_sequence,
)
from touchline.schemas import FIXTURE_KEYS, FOLDER_KEYS, SEASON_KEYS, SILVER_COLUMNS


def compute_folder_checks(silver: DataFrame) -> DataFrame:
    """Compare each folder's row counts and outcome rates with the previous one and flag shrinkage."""
    is_finished = expr(f"{FULL_TIME_FILTER} AND {HAS_SCORE_FILTER}")
    folder_stats = silver.groupBy(FOLDER_KEYS).agg(
        count("*").alias("row_count"),
        count_if(is_finished).alias("finished_rows"),
        avg(when(is_finished, expr("int(goals_home > goals_away)"))).alias("home_rate"),
        avg(when(is_finished, over_line())).alias("ou25_rate"),
    )
    previous = lag(struct("*")).over(Window.partitionBy(SEASON_KEYS).orderBy("dt"))
    return folder_stats.withColumn("previous", previous).selectExpr(
        *folder_stats.columns,
        "previous.dt AS previous_dt",
        "finished_rows - previous.finished_rows AS finished_change",
        "previous.ou25_rate AS previous_ou25_rate",
        "(row_count < previous.row_count OR finished_change < 0) IS TRUE AS shrank",
    )


def diff_latest_folders(silver: DataFrame) -> DataFrame:
    """Return the fixtures added, removed or changed between each season's two latest folders."""
    latest_df = build_folder_sequence(silver).where(
        "age = 0 AND previous_dt IS NOT NULL"
    )
    date_pairs = broadcast_if_small(
        latest_df.selectExpr(*SEASON_KEYS, "previous_dt AS old_dt", "dt AS new_dt")
    )
    fixtures = silver.where("fixture_id IS NOT NULL").join(date_pairs, SEASON_KEYS)

    join_keys = [*SEASON_KEYS, "old_dt", "new_dt", "fixture_id"]
    is_changed = col("change_type") == "changed"
    changed_cols = when(is_changed, differing_columns(SILVER_COLUMNS)).otherwise(
        array()
    )
    is_revised = expr(f"old.{FULL_TIME_FILTER}") & differs(
        ["status_short", "goals_home", "goals_away"]
    )
    return (
        pair_versions(
            fixtures.where("dt = old_dt"), fixtures.where("dt = new_dt"), join_keys
        )
        .withColumn(
            "change_type", change_kind(SILVER_COLUMNS, "added", "removed", "changed")
        )
        .where("change_type IS NOT NULL")
        .select(
            *FIXTURE_KEYS,
            "old_dt",
            "new_dt",
            "change_type",
            changed_cols.alias("changed_columns"),
            (is_changed & is_revised).eqNullSafe(True).alias("result_revised"),
        )
    )


def build_fixture_versions(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per contiguous period a fixture was unchanged.

    `valid_from` is inclusive. `valid_to` is exclusive, and null for the current version. A fixture
    has one row per day, so its window partition is bounded by the length of the season.
    """
    folder_dates = broadcast_if_small(
        build_folder_sequence(silver).select(*FOLDER_KEYS, "next_dt")
    )
    fixtures = silver.where("fixture_id IS NOT NULL").join(folder_dates, FOLDER_KEYS)
    fixtures = fixtures.select(
        *FIXTURE_KEYS, "dt", "next_dt", struct(*SILVER_COLUMNS).alias("content")
    )

    window = Window.partitionBy(reorder_sort_keys(FIXTURE_KEYS)).orderBy("dt")
    start_state = struct(col("dt").alias("day"), "content")
    end_state = struct(col("next_dt").alias("day"), "content")
    boundaries = fixtures.withColumns(
        {
            "opens": ~lag(end_state).over(window).eqNullSafe(start_state),
            "closes": ~lead(start_state).over(window).eqNullSafe(end_state),
        }
    ).where("opens OR closes")
    valid_to = when(col("closes"), col("next_dt")).otherwise(
        lead("next_dt").over(window)
    )
    version_number = count_if("opens").over(window)
    return (
        boundaries.withColumns({"version_number": version_number, "valid_to": valid_to})
        .where("opens")
        .selectExpr(
            *SEASON_KEYS, "version_number", "dt AS valid_from", "valid_to", "content.*"
        )
    )
