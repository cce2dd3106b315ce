"""Streaming jobs that maintain each fixture's latest state and the team form derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import DataStreamWriter

from touchline.functions.outcomes import points
from touchline.operators.picking import keep_last_per_key, deduplicate_by_key
from touchline.operators.sequences import Sequences
from touchline.operators.sides import explode_appearances
from touchline.operators.sizing import broadcast_if_small
from touchline.plans import silver
from touchline.plans.form import match_order, with_form_columns
from touchline.plans.updates import RECENCY, fixture_states, identified
from touchline.schemas import (
    FIXTURE_KEYS,
    FORM_COLUMNS,
    POLLED_STATE_COLUMNS,
    SEASON_KEYS,
    SEASON_COLUMNS,
    TEAM_KEYS,
)
from touchline.sources.folders import FolderTable
from touchline.sources.lake import Lake
from touchline.sources.versioned import KeyedTable
from touchline.streaming.runner import for_each_change
from touchline.workspace import run_in_parallel


def state_table(lake: Lake) -> KeyedTable:
    """Return the table of each fixture's latest update, update count and first fetch time."""
    columns = {
        **POLLED_STATE_COLUMNS,
        "updates_seen": "bigint",
        "first_fetched_at": "timestamp",
    }
    return lake.running_table("streams/fixture_state/table", columns, FIXTURE_KEYS)


def unidentified_table(lake: Lake) -> FolderTable:
    """Return the quarantine table for updates without a fixture ID."""
    columns = {
        name: dtype for name, dtype in POLLED_STATE_COLUMNS.items() if name != "season"
    }
    return lake.folder_table("quarantine/updates", columns, by=["season"])


def keep_fixture_states(lake: Lake, updates: DataFrame) -> DataStreamWriter:
    """Maintain `state_table`. Batch cost scales with the number of updates, not the table size."""
    # Each update without a fixture ID forms its own group, so it passes through to quarantine.
    polls_df = deduplicate_by_key(updates.select(*POLLED_STATE_COLUMNS), "update_id")
    states_df = keep_last_per_key(
        polls_df.withColumn(
            "stray_id", expr("IF(fixture_id IS NULL, update_id, NULL)")
        ),
        [*FIXTURE_KEYS, "stray_id"],
        RECENCY,
        updates_seen=count("*"),
        first_fetched_at=F.min("fetched_at"),
    )

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        unidentified_df = changes_df.where("fixture_id IS NULL")
        run_in_parallel(
            lake.spark,
            lambda: state_table(lake).merge(identified(changes_df), version=batch_id),
            lambda: unidentified_table(lake).append_missing(
                unidentified_df, ["update_id"]
            ),
        )

    return for_each_change(lake, "fixture_state", states_df, process_batch)


def form_table(lake: Lake) -> KeyedTable:
    """Return the table of each team's matches played, points and form after its latest result."""
    columns = {
        **SEASON_COLUMNS,
        **dict.fromkeys(("team_id", "played", "points"), "bigint"),
        **FORM_COLUMNS,
    }
    return lake.running_table("streams/team_form/table", columns, TEAM_KEYS)


def keep_team_form(lake: Lake, updates: DataFrame) -> DataStreamWriter:
    """Maintain `form_table`, recomputing only teams with an added or retracted result."""
    fixture_table = lake.running_table(
        "streams/team_form/fixtures", POLLED_STATE_COLUMNS, FIXTURE_KEYS, bucketed=True
    )

    def get_team_results(fixtures_df: DataFrame) -> DataFrame:
        return explode_appearances(
            silver.filter_valid_matches(fixtures_df), [*FIXTURE_KEYS, "fixture_ts_utc"]
        )

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        fixture_table.merge(changes_df, version=batch_id)
        states_df = changes_df
        if batch_id > 0:
            states_df = states_df.unionByName(
                fixture_table.matching(changes_df.select(FIXTURE_KEYS), before=batch_id)
            )
        affected_teams_df = get_team_results(states_df).select(TEAM_KEYS).distinct()

        season_fixtures_df = fixture_table.matching(changes_df.select(SEASON_KEYS))
        results_df = get_team_results(season_fixtures_df).join(
            broadcast_if_small(affected_teams_df), TEAM_KEYS, "semi"
        )
        history = with_form_columns(
            Sequences.of(results_df, TEAM_KEYS, match_order()), after_match=True
        )
        history_df = history.rows().select(
            *TEAM_KEYS, "position", "win_int", *FORM_COLUMNS
        )
        form_df = keep_last_per_key(
            history_df,
            TEAM_KEYS,
            ["position"],
            played=count("*"),
            points=F.sum(points()),
        )
        form_table(lake).merge(form_df, deletes=affected_teams_df, version=batch_id)

    return for_each_change(lake, "team_form", fixture_states(updates), process_batch)
