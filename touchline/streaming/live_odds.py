"""Streaming win probabilities for live matches, based on the score and elapsed time."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from touchline.models.inputs import OUTCOME_PROB_COLUMNS, outcome_index
from touchline.models.training import (
    fit_classifier,
    load_model,
    save_model,
    with_probabilities,
)
from touchline.operators.picking import deduplicate_by_key
from touchline.plans import silver
from touchline.plans.updates import IN_PLAY, fixture_states, identified
from touchline.schemas import FIXTURE_KEYS, to_ddl
from touchline.sources.lake import Lake
from touchline.streaming.runner import create_checkpointed_writer
from touchline.workspace import materialize

_STREAM_NAME = "live_odds"
_PREDICTION_COLUMNS = {
    **dict.fromkeys(("update_id", *FIXTURE_KEYS), "bigint"),
    **dict.fromkeys(OUTCOME_PROB_COLUMNS, "double"),
}

# Goal lead and time left saturate smoothly instead of being clipped: each extra goal has less
# effect, and the time left keeps decreasing through stoppage time without reaching zero.
_GOAL_LEAD_SQL = "(4 * tanh(zeroifnull(double(goals_home) - goals_away) / 4))"
_MINUTES_LEFT_SQL = "(93 - zeroifnull(double(status_elapsed)))"
_TIME_LEFT_SQL = f"(0.01 + 3 * tanh(({_MINUTES_LEFT_SQL} + hypot({_MINUTES_LEFT_SQL}, 3)) / 2 / 90 / 3))"
# The standard deviation of remaining goals scales with sqrt(time left), so normalize the lead by it.
_FEATURE_EXPRESSIONS = {
    "lead": _GOAL_LEAD_SQL,
    "safety": f"{_GOAL_LEAD_SQL} / sqrt({_TIME_LEFT_SQL})",
    "distance": f"abs({_GOAL_LEAD_SQL}) / sqrt({_TIME_LEFT_SQL})",
    "deadlock": f"IF({_GOAL_LEAD_SQL} = 0, -ln({_TIME_LEFT_SQL}), 0)",
    "time_left": _TIME_LEFT_SQL,
}


def get_distinct_live_updates(updates: DataFrame) -> DataFrame:
    """Return in-play updates with a fixture, elapsed time and score, deduplicated by `update_id`."""
    valid_filter = (
        f"{IN_PLAY} AND status_elapsed IS NOT NULL AND {silver.HAS_SCORE_FILTER}"
    )
    valid_updates = identified(updates).where(valid_filter)
    columns = ["update_id", *FIXTURE_KEYS, "status_elapsed", "goals_home", "goals_away"]
    return deduplicate_by_key(valid_updates.select(columns), "update_id")


def load_or_fit_live_model(lake: Lake, past_updates: DataFrame) -> PipelineModel:
    """Load the in-play model, or fit and save it on first use so a restarted stream reuses it."""
    if saved_model := load_model(lake, _STREAM_NAME):
        return saved_model
    finished_fixtures = silver.filter_finished(fixture_states(past_updates))
    outcomes = finished_fixtures.select(*FIXTURE_KEYS, outcome_index().alias("outcome"))
    training_df = materialize(
        get_distinct_live_updates(past_updates).join(outcomes, FIXTURE_KEYS)
    ).rows
    model = fit_classifier(
        training_df,
        _FEATURE_EXPRESSIONS,
        "outcome",
        len(OUTCOME_PROB_COLUMNS),
        penalty=0.001,
    )
    return save_model(lake, _STREAM_NAME, model)


def write_live_predictions(
    lake: Lake, updates: DataFrame, model: PipelineModel
) -> DataStreamWriter:
    """Return a file sink writer that appends each live update's probabilities exactly once."""
    predictions = with_probabilities(
        model, get_distinct_live_updates(updates), OUTCOME_PROB_COLUMNS
    ).select(*_PREDICTION_COLUMNS)
    return (
        create_checkpointed_writer(lake, _STREAM_NAME, predictions)
        .format("parquet")
        .option("path", _table_path(lake))
    )


def read_live_predictions(lake: Lake) -> DataFrame:
    """Read the live predictions written so far."""
    return lake.spark.read.schema(to_ddl(_PREDICTION_COLUMNS)).parquet(
        _table_path(lake)
    )


def _table_path(lake: Lake) -> str:
    return lake.path(f"streams/{_STREAM_NAME}/table")
