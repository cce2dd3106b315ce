"""Streaming jobs match their batch results with shuffled input and a mid-run restart."""

from pathlib import Path
from random import Random

import pytest

from tests.building import (
    write_input_file,
    at,
    make_fixture,
    played,
    make_pull,
    make_snapshot,
    update,
)
from tests.comparing import assert_same_rows, values
from tests.messy import messy_tables
from tests.stopping import stopped
from touchline.models.inputs import OUTCOME_PROB_COLUMNS
from touchline.models.training import with_probabilities
from touchline.sources.folders import FolderTable
from touchline.sources.tables import read_table, stream_table
from touchline.sources.versioned import KeyedTable
from touchline.streaming import activity, alerts, fixtures, layers, live_odds
from touchline.streaming.runner import run_available_now

# Per stream: input table, job, result reader, and the write after which a failure is injected.
STREAMS = {
    "stream_land_snapshots": (
        "api_pulls",
        layers.keep_bronze,
        layers.pull_outcomes,
        (FolderTable, "append", "bronze/fixtures"),
    ),
    "stream_bronze_to_silver": (
        "bronze_snapshots",
        layers.keep_silver,
        lambda lake: lake.silver.read(),
        (FolderTable, "replace", "silver/fixtures"),
    ),
    "stream_pull_health": (
        "api_pulls",
        activity.count_calls,
        activity.hourly_health,
        (KeyedTable, "merge", "table"),
    ),
    "stream_fixture_state": (
        "fixture_updates",
        fixtures.keep_fixture_states,
        lambda lake: fixtures.state_table(lake).read(),
        (KeyedTable, "merge", "table"),
    ),
    "stream_team_form": (
        "fixture_updates",
        fixtures.keep_team_form,
        lambda lake: fixtures.form_table(lake).read(),
        (KeyedTable, "merge", "fixtures"),
    ),
    "stream_result_conflicts": (
        "fixture_updates",
        alerts.watch_conflicts,
        lambda lake: alerts.conflict_table(lake).read(),
        (FolderTable, "append", "table"),
    ),
    "stream_missing_results": (
        "fixture_updates",
        alerts.watch_missing_results,
        lambda lake: alerts.overdue_table(lake).read(),
        (KeyedTable, "merge", "sightings"),
    ),
    "stream_matchday_sessions": (
        "fixture_updates",
        activity.keep_sessions,
        lambda lake: activity.session_table(lake).read(),
        (KeyedTable, "merge", "slots"),
    ),
}


def make_micro_batches(table: str) -> list[list[dict]]:
    """Shuffle the messy table and split it into two large micro-batches and a small one."""
    rows = messy_tables()[table]
    rows = Random(4).sample(rows, len(rows))
    return [rows[: len(rows) // 2], rows[len(rows) // 2 : -8], rows[-8:]]


def make_batch(table: str, leagues: list[int], batch_index: int) -> list[dict]:
    """Build one batch of input rows for `table`, with data to write for each league."""
    rows = []
    for league in leagues:
        record_id = 100 * league + 10 * batch_index
        rows += {
            "api_pulls": [
                make_pull(
                    record_id,
                    [played(batch_index)],
                    at(hours=batch_index),
                    league=league,
                )
            ],
            "bronze_snapshots": [
                make_snapshot([played(batch_index)], str(batch_index), league=league)
            ],
            "fixture_updates": [
                update(
                    record_id,
                    batch_index,
                    at(batch_index),
                    league=league,
                    status_short="1H",
                ),
                update(
                    record_id + 1,
                    batch_index,
                    at(batch_index, hours=1),
                    league=league,
                    goals=(0, 7),
                ),
            ],
        }[table]
    return rows


def test_silver_stream_retains_only_latest_merged_copy(spark, lake, tmp_path):
    for i in range(4):
        data_dir = write_input_file(
            tmp_path, "bronze_snapshots", make_batch("bronze_snapshots", [7], i)
        )
    run_available_now(
        layers.keep_silver(lake, stream_table(spark, data_dir, "bronze_snapshots", 1))
    )
    assert lake.silver.read().count() == 4
    assert len(list(Path(lake.path("streams/silver/merged")).iterdir())) == 1


def test_team_form_drops_team_when_its_only_result_is_cancelled(spark, lake, tmp_path):
    def process_batch(*updates: dict) -> list[tuple]:
        data_dir = write_input_file(tmp_path, "fixture_updates", list(updates))
        run_available_now(
            fixtures.keep_team_form(
                lake, stream_table(spark, data_dir, "fixture_updates")
            )
        )
        return values(fixtures.form_table(lake).read(), "team_id", "points")

    assert process_batch(update(1, 1, at(1)), update(2, 2, at(2), away=3)) == [
        (1, 6),
        (2, 0),
        (3, 0),
    ]
    assert process_batch(update(3, 1, at(9), status_short="CANC")) == [(1, 3), (3, 0)]


@pytest.mark.parametrize("lose", [lambda file: file.write_bytes(b""), Path.unlink])
def test_silver_recovers_from_partition_loss_during_overwrite(
    spark, lake, tmp_path, lose
):
    def process_batch(*snapshots: dict) -> None:
        data_dir = write_input_file(tmp_path, "bronze_snapshots", list(snapshots))
        run_available_now(
            layers.keep_silver(lake, stream_table(spark, data_dir, "bronze_snapshots"))
        )

    process_batch(make_snapshot([played(1)], "a"))
    with stopped(FolderTable, "replace", "silver/fixtures", after=False):
        process_batch(make_snapshot([played(2)], "b"))
    # Simulate a crash between deleting the only partition and moving its replacement into place.
    lose(next(Path(lake.silver.path).rglob("part-*")))
    process_batch()
    assert values(lake.silver.read(), "fixture_id") == [(1,), (2,)]


def test_live_updates_are_scored_once_with_one_model(spark, lake, messy_dir, tmp_path):
    for rows in make_micro_batches("fixture_updates"):
        data_dir = write_input_file(tmp_path, "fixture_updates", rows)
        model = live_odds.load_or_fit_live_model(
            lake, read_table(spark, data_dir, "fixture_updates")
        )
        run_available_now(
            live_odds.write_live_predictions(
                lake, stream_table(spark, data_dir, "fixture_updates"), model
            )
        )

    updates_df = live_odds.get_distinct_live_updates(
        read_table(spark, messy_dir, "fixture_updates")
    )
    actual_df = live_odds.read_live_predictions(lake)
    assert_same_rows(
        actual_df,
        with_probabilities(model, updates_df, OUTCOME_PROB_COLUMNS).select(
            actual_df.columns
        ),
    )
