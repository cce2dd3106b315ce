"""Streaming alerts for results that conflict with silver or fail to arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull
from pyspark.sql.streaming import DataStreamWriter

from touchline.errors import MissingInputError
from touchline.functions.instants import MICROS_PER_HOUR
from touchline.functions.outcomes import over_line, result_sign
from touchline.plans import silver
from touchline.plans.updates import CLOSING, IN_PLAY, identified
from touchline.schemas import FIXTURE_KEYS, SEASON_COLUMNS
from touchline.sources.folders import FolderTable
from touchline.sources.lake import Lake
from touchline.sources.scopes import Touched
from touchline.sources.versioned import KeyedTable
from touchline.streaming.runner import for_each_batch
from touchline.workspace import cached

RESULT_DEADLINE = 4 * MICROS_PER_HOUR

_FIXTURE_COLUMNS = {**SEASON_COLUMNS, "fixture_id": "bigint"}
_SCORES = ("goals_home", "goals_away", "stored_home", "stored_away")


def conflict_table(lake: Lake) -> FolderTable:
    """Return the alert table, with one row per update whose final score differs from silver."""
    columns = {
        **dict.fromkeys(("update_id", "league", "fixture_id", *_SCORES), "bigint"),
        **dict.fromkeys(("outcome_flips", "ou25_flips"), "boolean"),
    }
    return lake.folder_table("streams/result_conflicts/table", columns, by=["season"])


def find_score_conflicts(updates: DataFrame, current_df: DataFrame) -> DataFrame:
    """Find final scores that differ from silver and flag whether the difference changes a label."""
    polled_columns = _SCORES[:2]
    stored_columns = _SCORES[2:]
    stored_df = silver.filter_finished(current_df).selectExpr(
        *FIXTURE_KEYS, "goals_home AS stored_home", "goals_away AS stored_away"
    )
    return (
        stored_df.join(silver.filter_finished(updates), FIXTURE_KEYS)
        .where("goals_home <> stored_home OR goals_away <> stored_away")
        .select(
            "update_id",
            *FIXTURE_KEYS,
            *_SCORES,
            (result_sign(*polled_columns) != result_sign(*stored_columns)).alias(
                "outcome_flips"
            ),
            (over_line(*polled_columns) != over_line(*stored_columns)).alias(
                "ou25_flips"
            ),
        )
        .distinct()
    )


def watch_conflicts(
    lake: Lake, updates: DataFrame, history_df: DataFrame | None = None
) -> DataStreamWriter:
    """Append each alert once, comparing with the latest day in `history_df` or the lake's silver.

    Each micro-batch reads only the affected seasons. Lake partitions are re-listed for every batch,
    so the stream picks up newer snapshot dates.
    """
    if history_df is None and not lake.silver.exists():
        raise MissingInputError(f"Nothing has been stored at {lake.silver.path}.")

    def read_current_silver(scope: Touched) -> DataFrame:
        if history_df is not None:
            return silver.get_current_rows(scope.around(history_df))
        table = lake.silver.within(scope)
        return table.read_latest() if table.exists() else table.read()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(
            find_score_conflicts(batch_df, read_current_silver(Touched.by(batch_df)))
        ) as conflicts_df:
            conflict_table(lake).append_missing(conflicts_df, ["update_id"])

    return for_each_batch(
        lake,
        "result_conflicts",
        silver.filter_finished(identified(updates)),
        process_batch,
    )


def overdue_table(lake: Lake) -> KeyedTable:
    """Return the table of fixtures seen live, with first live time, close time and `missing` flag."""
    columns = {
        **_FIXTURE_COLUMNS,
        **dict.fromkeys(("live_at", "closed_at"), "timestamp"),
        "missing": "boolean",
    }
    return lake.running_table("streams/missing_results/table", columns, FIXTURE_KEYS)


def watch_missing_results(lake: Lake, updates: DataFrame) -> DataStreamWriter:
    """Maintain `overdue_table`.

    A late-arriving poll can shift a fixture's first live timestamp, and thus its four-hour result
    window. All observations are therefore retained, and each batch's fixtures are re-evaluated.
    """
    columns = {**_FIXTURE_COLUMNS, "fetched_at": "timestamp", "live": "boolean"}
    table_name = "streams/missing_results/sightings"
    observation_table = lake.running_table(
        table_name, columns, list(columns), bucketed=True
    )
    observations_df = identified(updates).where(f"{IN_PLAY} OR {CLOSING}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observation_table.merge(batch_df.distinct(), version=batch_id)
        affected_df = observation_table.matching(batch_df.select(FIXTURE_KEYS))
        overdue_table(lake).merge(
            _get_first_live_and_close_times(affected_df), version=batch_id
        )

    stream_df = observations_df.selectExpr(
        *FIXTURE_KEYS, "fetched_at", f"{IN_PLAY} AS live"
    )
    return for_each_batch(lake, "missing_results", stream_df, process_batch)


def _get_first_live_and_close_times(observations_df: DataFrame) -> DataFrame:
    """Return each fixture's first live timestamp and first closing timestamp within the deadline."""
    first_live_df = (
        observations_df.where("live")
        .groupBy(FIXTURE_KEYS)
        .agg(F.min("fetched_at").alias("live_at"))
    )
    within_deadline = f"unix_micros(fetched_at) - unix_micros(live_at) BETWEEN 0 AND {RESULT_DEADLINE}"
    return (
        observations_df.join(first_live_df, FIXTURE_KEYS)
        .groupBy(*FIXTURE_KEYS, "live_at")
        .agg(
            expr(
                f"min(IF(NOT live AND {within_deadline}, fetched_at, NULL)) AS closed_at"
            )
        )
        .withColumn("missing", isnull("closed_at"))
    )
