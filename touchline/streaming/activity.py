"""Streaming activity metrics: hourly API call counts and per-league match activity sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lag,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from touchline.functions.instants import MICROS_PER_HOUR, period_start
from touchline.operators.picking import deduplicate_by_key
from touchline.plans.silver import FULL_TIME_FILTER
from touchline.plans.updates import IN_PLAY
from touchline.schemas import FIXTURE_KEYS, SEASON_KEYS, SEASON_COLUMNS
from touchline.sources.lake import Lake
from touchline.sources.versioned import KeyedTable
from touchline.streaming.runner import for_each_change

SESSION_GAP = 3 * MICROS_PER_HOUR

_CALL_COUNTS = {
    "pulls": "count(*)",
    "ok": "count_if(http_status = 200)",
    "throttled": "count_if(http_status = 429)",
    "no_answer": "count_if(http_status IS NULL)",
    "failed": "count_if(http_status NOT IN (200, 429))",
    "body_bytes": "sum(body_bytes)",
}


def _call_table(lake: Lake) -> KeyedTable:
    key_columns = {"hour_start": "timestamp", **SEASON_COLUMNS}
    columns = {**key_columns, **dict.fromkeys(_CALL_COUNTS, "bigint")}
    return lake.running_table("streams/pull_health/table", columns, list(key_columns))


def count_calls(lake: Lake, pulls: DataFrame) -> DataStreamWriter:
    """Maintain call counts per UTC hour and season. Body sizes are computed before any shuffle."""
    calls_df = pulls.select(
        "pull_id",
        period_start("fetched_at", MICROS_PER_HOUR).alias("hour_start"),
        *SEASON_KEYS,
        "http_status",
        expr("zeroifnull(octet_length(body)) AS body_bytes"),
    )
    counts_df = (
        deduplicate_by_key(calls_df, "pull_id")
        .groupBy("hour_start", *SEASON_KEYS)
        .agg(
            *(expr(f"{agg_expr} AS {name}") for name, agg_expr in _CALL_COUNTS.items())
        )
    )

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        _call_table(lake).merge(changes_df, version=batch_id)

    return for_each_change(lake, "pull_health", counts_df, process_batch)


def hourly_health(lake: Lake) -> DataFrame:
    """Return hourly call totals and the number of seasons with a successful response."""
    totals = (F.sum(name).alias(name) for name in _CALL_COUNTS)
    seasons_ok = count_if(col("ok") > 0).alias("seasons_ok")
    return _call_table(lake).read().groupBy("hour_start").agg(*totals, seasons_ok)


def session_table(lake: Lake) -> KeyedTable:
    """Return the table of sessions per season, with time ranges and update and fixture counts."""
    columns = {
        **SEASON_COLUMNS,
        **dict.fromkeys(("started_at", "ended_at"), "timestamp"),
        **dict.fromkeys(("updates", "fixtures", "finished_fixtures"), "bigint"),
    }
    keys = [*SEASON_KEYS, "started_at"]
    return lake.running_table("streams/sessions/table", columns, keys, bucketed=True)


def keep_sessions(lake: Lake, updates: DataFrame) -> DataStreamWriter:
    """Maintain `session_table`. A late-arriving update may merge two sessions.

    Updates are pre-aggregated by fixture and time slot. The slot length equals the session gap, so
    a slot never spans two sessions, and sessions can be rebuilt from the aggregates alone.
    """
    columns = {
        **SEASON_COLUMNS,
        # Wrap the ID in a struct: updates without a fixture ID still count, but keys cannot be null.
        "fixture": "struct<fixture_id:bigint>",
        **dict.fromkeys(("slot", "started_at", "ended_at"), "timestamp"),
        "updates": "bigint",
        "finished": "boolean",
    }
    keys = [*SEASON_KEYS, "fixture", "slot"]
    slot_table = lake.running_table(
        "streams/sessions/slots", columns, keys, bucketed=True
    )
    activity_df = updates.where(f"{IN_PLAY} OR {FULL_TIME_FILTER}")
    polls_df = activity_df.select(
        "update_id", *FIXTURE_KEYS, "fetched_at", "status_short"
    )
    slot_stats_df = (
        deduplicate_by_key(polls_df, "update_id")
        .groupBy(*FIXTURE_KEYS, period_start("fetched_at", SESSION_GAP).alias("slot"))
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("updates"),
            expr(f"bool_or({FULL_TIME_FILTER}) AS finished"),
        )
    )

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        slot_table.merge(
            changes_df.withColumn("fixture", struct("fixture_id")), version=batch_id
        )
        table = session_table(lake)
        seasons_df = changes_df.select(SEASON_KEYS)
        stale_df = table.matching(seasons_df)
        table.merge(
            _sessionize(slot_table.matching(seasons_df)),
            deletes=stale_df,
            version=batch_id,
        )

    return for_each_change(lake, "sessions", slot_stats_df, process_batch)


def _sessionize(slot_stats_df: DataFrame) -> DataFrame:
    """Group each season's slots into sessions, windowing over one row per slot, not per poll."""
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    aggregates = [*time_bounds, F.sum("updates").alias("updates")]
    season_window = Window.partitionBy(SEASON_KEYS).orderBy("slot")
    gap_micros = unix_micros("started_at") - unix_micros(
        lag("ended_at").over(season_window)
    )
    sessions_df = (
        slot_stats_df.groupBy(*SEASON_KEYS, "slot")
        .agg(*time_bounds)
        .withColumn("opens", gap_micros > SESSION_GAP)
        .select(
            *SEASON_KEYS, "slot", count_if("opens").over(season_window).alias("session")
        )
    )
    return (
        slot_stats_df.join(sessions_df, [*SEASON_KEYS, "slot"])
        .groupBy(*SEASON_KEYS, "session", "fixture.fixture_id")
        .agg(*aggregates, bool_or("finished").alias("finished"))
        .groupBy(*SEASON_KEYS, "session")
        .agg(
            *aggregates,
            count("fixture_id").alias("fixtures"),
            expr("count_if(finished AND fixture_id IS NOT NULL) AS finished_fixtures"),
        )
    )
