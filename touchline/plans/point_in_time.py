"""Point-in-time form as of kick-off, excluding late-arriving results and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    struct,
    unix_micros,
)

from touchline.functions.outcomes import points
from touchline.operators.changes import differs, pair_versions
from touchline.operators.sequences import Sequences, latest, running_min, total
from touchline.operators.sides import explode_appearances
from touchline.operators.spans import top_n_covering_intervals
from touchline.plans import silver
from touchline.plans.form import FORM_LENGTH
from touchline.plans.updates import RECENCY, fixture_states, identified
from touchline.schemas import APPEARANCE_KEYS, FIXTURE_KEYS, SEASON_KEYS, TEAM_KEYS
from touchline.workspace import run_in_parallel, materialize

_MAX_TIMESTAMP_MICROS = 2**63 - 1


def compute_point_in_time_form(updates: DataFrame) -> DataFrame:
    """Compute both teams' form per fixture from the last five results received before kick-off.

    Each version of a result has a validity interval that covers a range of the team's kick-offs.
    Finding the latest results per kick-off is then an interval lookup, which avoids a self-join
    of each team's fixtures.
    """
    timeline = materialize(
        _build_team_timeline(materialize(_build_validity_intervals(updates)).rows)
    ).rows
    kick_offs = timeline.where("change = 0").select(
        "point", "known_results", *APPEARANCE_KEYS
    )
    intervals = (
        timeline.where("change <> 0")
        .withColumnRenamed("fixture_id", "result_id")
        .groupBy(
            *TEAM_KEYS,
            "update_id",
            "result_id",
            "fixture_ts_utc",
            "gf",
            "ga",
            "win_int",
        )
        .agg(expr("min(point) + 1 AS start"), expr("max(point) + 1 AS stop"))
    )
    result_struct = struct(
        "fixture_ts_utc", "result_id", points().alias("points"), "gf", "ga"
    )
    # Fetch one extra result, because a fixture may have had its own before its final kick-off.
    latest_results = top_n_covering_intervals(
        kick_offs, intervals, TEAM_KEYS, result_struct, FORM_LENGTH + 1
    )

    other_results = F.filter(
        "best", lambda result: result["result_id"] != col("fixture_id")
    )
    sum_fields = {"l5_points": "points", "l5_gf_sum": "gf", "l5_ga_sum": "ga"}
    return latest_results.withColumn(
        "recent", F.slice(other_results, 1, FORM_LENGTH)
    ).selectExpr(
        *APPEARANCE_KEYS,
        "known_results",
        *(
            f"aggregate(recent.{field}, 0L, (a, b) -> a + b) AS {alias}"
            for alias, field in sum_fields.items()
        ),
    )


def measure_form_leakage(updates: DataFrame) -> DataFrame:
    """Measure per season how often hindsight form differs from point-in-time form.

    Hindsight form treats each fixture's final state as available from kick-off. A model trained
    on it overstates its production performance, increasingly so as `differing_rate` rises.
    """
    backdated_states = fixture_states(updates).withColumn(
        "received_at", col("fixture_ts_utc")
    )
    as_of_form, hindsight_form = run_in_parallel(
        updates.sparkSession,
        lambda: compute_point_in_time_form(updates),
        lambda: compute_point_in_time_form(backdated_states),
    )
    is_changed = differs(["l5_points", "l5_gf_sum", "l5_ga_sum"])
    return (
        pair_versions(as_of_form, hindsight_form, APPEARANCE_KEYS, "inner")
        .groupBy(SEASON_KEYS)
        .agg(
            count("*").alias("sides"),
            expr("count_if(old.known_results < new.known_results) AS awaiting_results"),
            count_if(is_changed).alias("differing"),
            avg(is_changed.cast("int")).alias("differing_rate"),
            expr("avg(abs(new.l5_points - old.l5_points)) AS mean_points_gap"),
        )
    )


def _build_validity_intervals(updates: DataFrame) -> DataFrame:
    """Return each update that was ever current, valid from `since` to `until` (microseconds).

    An update is valid until a newer one arrives. `kick_off` comes from the fixture's latest update.
    """
    polls = (
        identified(updates).distinct().withColumn("since", unix_micros("received_at"))
    )
    return (
        Sequences.of(polls, FIXTURE_KEYS, [desc(name) for name in RECENCY])
        .running(
            first_arrival=running_min("since"),
            kick_off=latest("IF(position = 1, unix_micros(fixture_ts_utc), NULL)"),
        )
        .recent(
            1,
            lambda window: {
                "until": lag("first_arrival", 1, _MAX_TIMESTAMP_MICROS).over(window)
            },
        )
        .rows()
        .where("since < until")
        .drop(
            "position", "first_arrival", "received_at", "fetched_at", "status_elapsed"
        )
    )


def _build_team_timeline(states: DataFrame) -> DataFrame:
    """Build team timelines of kick-offs (`change` 0), result arrivals (1) and retractions (-1).

    `point` is the running count of kick-offs. `known_results` counts the results of other
    fixtures that are valid at a kick-off.
    """
    version_cols = ["fixture_ts_utc", "update_id", "since", "until", "kick_off"]
    # A result counts for a team even if its opponent is unknown.
    finished_df = silver.filter_finished(states).where(
        f"{silver.HAS_ID_AND_KICK_OFF_FILTER} AND NOT home_team_id <=> away_team_id"
    )
    results = explode_appearances(finished_df, [*FIXTURE_KEYS, *version_cols])
    own_results = results.where("since < kick_off AND kick_off <= until").selectExpr(
        *FIXTURE_KEYS, "team_id", "1 AS own_results"
    )
    scheduled_df = states.where(
        f"until = {_MAX_TIMESTAMP_MICROS} AND {silver.HAS_ID_AND_KICK_OFF_FILTER} AND {silver.DISTINCT_TEAMS_FILTER}"
    )
    kick_offs = (
        explode_appearances(scheduled_df, [*FIXTURE_KEYS, "kick_off AS moment"])
        .selectExpr(*APPEARANCE_KEYS, "moment", "0 AS change", "false AS is_news")
        .join(own_results, [*FIXTURE_KEYS, "team_id"], "left")
    )
    result_events = results.selectExpr(
        *APPEARANCE_KEYS,
        *("update_id", "fixture_ts_utc", "gf", "ga", "win_int", "true AS is_news"),
        "stack(2, since, 1, until, -1) AS (moment, change)",
    )
    events = kick_offs.unionByName(result_events, allowMissingColumns=True)
    return (
        Sequences.of(events, TEAM_KEYS, ["moment", "is_news", "fixture_id", "change"])
        .running(point=total("int(NOT is_news)"), believed=total("change"))
        .rows()
        .withColumn("known_results", expr("believed - zeroifnull(own_results)"))
        .drop("position", "moment", "is_news", "believed", "own_results")
    )
