"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.queries import inputs
from touchline.schemas import FIXTURE_KEYS
from touchline.sources.lake import Lake
from touchline.sources.tables import read_table, stream_table
from touchline.streaming import activity, alerts, fixtures, layers, live_odds
from touchline.streaming.runner import run_available_now


def stream_land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest API responses as they arrive and report each call's outcome.

    Every call is written exactly once, to either bronze or the reject log, even if it is
    redelivered. Returns one row per call.
    """
    lake = Lake.fresh(spark)
    run_available_now(
        layers.keep_bronze(lake, stream_table(spark, data_dir, "api_pulls"))
    )
    return layers.pull_outcomes(lake)


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update silver's daily partitions as snapshots arrive.

    A late-arriving snapshot never overwrites a newer one, so the table matches a batch build.
    Returns one row per partition and fixture.
    """
    lake = Lake.fresh(spark)
    run_available_now(
        layers.keep_silver(lake, stream_table(spark, data_dir, "bronze_snapshots"))
    )
    return lake.silver.read()


def stream_pull_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly health metrics for API calls.

    Throttling and outages show up here before any table goes stale. Returns one row per UTC hour.
    """
    lake = Lake.fresh(spark)
    run_available_now(
        activity.count_calls(lake, stream_table(spark, data_dir, "api_pulls"))
    )
    return activity.hourly_health(lake)


def stream_fixture_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each fixture's latest state.

    Updates are ordered by fetch time, not arrival time. Those without a fixture id are quarantined.
    Returns one row per fixture.
    """
    lake = Lake.fresh(spark)
    run_available_now(
        fixtures.keep_fixture_states(lake, _read_updates_stream(spark, data_dir))
    )
    return fixtures.state_table(lake).read()


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each team's form as results arrive, are corrected or are overturned.

    Returns one row per team with its form going into the next match. Each micro-batch recomputes
    only the affected teams.
    """
    lake = Lake.fresh(spark)
    run_available_now(
        fixtures.keep_team_form(lake, _read_updates_stream(spark, data_dir))
    )
    return fixtures.form_table(lake).read()


def stream_result_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for every incoming final score that conflicts with silver.

    Returns one row per conflicting update, indicating whether it would change a training label.
    """
    lake = Lake.fresh(spark)
    updates = _read_updates_stream(spark, data_dir)
    run_available_now(
        alerts.watch_conflicts(
            lake, updates, inputs.read_silver_history(spark, data_dir)
        )
    )
    key_columns = ["update_id", *FIXTURE_KEYS]
    conflicts = alerts.conflict_table(lake).read()
    return conflicts.select(*key_columns, *conflicts.drop(*key_columns).columns)


def stream_missing_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag live matches that have no final result within four hours.

    A lost final update would silently exclude the match from team form. Returns one row per fixture
    that was seen in play.
    """
    lake = Lake.fresh(spark)
    run_available_now(
        alerts.watch_missing_results(lake, _read_updates_stream(spark, data_dir))
    )
    return alerts.overdue_table(lake).read()


def stream_matchday_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each league's match activity.

    This lets features be rebuilt once per match day rather than once per result. Returns one row
    per session; a gap of over three hours closes a session.
    """
    lake = Lake.fresh(spark)
    run_available_now(
        activity.keep_sessions(lake, _read_updates_stream(spark, data_dir))
    )
    return activity.session_table(lake).read()


def stream_live_outcome_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an in-play win probability model on past seasons and score the latest as a stream.

    Returns one row per in-play update, with the saved model's prediction from that update's score
    and elapsed time.
    """
    lake = Lake.fresh(spark)
    updates = read_table(spark, data_dir, "fixture_updates")
    is_latest = col("season") == updates.agg(F.max("season")).first()[0]
    model = live_odds.load_or_fit_live_model(lake, updates.where(~is_latest))
    run_available_now(
        live_odds.write_live_predictions(
            lake, _read_updates_stream(spark, data_dir).where(is_latest), model
        )
    )
    return live_odds.read_live_predictions(lake)


def _read_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "fixture_updates")
