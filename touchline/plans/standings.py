"""Season standings, pre-match table positions and team streaks."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, expr

from touchline.functions.instants import to_utc_date
from touchline.functions.outcomes import points
from touchline.operators.picking import top_n_per_key
from touchline.operators.sequences import total
from touchline.operators.sides import explode_appearances
from touchline.plans.form import (
    FORM_LENGTH,
    STREAK_CONDITIONS,
    build_team_histories,
    with_lag_columns,
)
from touchline.schemas import APPEARANCE_KEYS, FIXTURE_KEYS, SEASON_KEYS, TEAM_KEYS
from touchline.session import get_parallelism, get_max_group_rows
from touchline.workspace import materialize


def build_league_tables(matches: DataFrame) -> DataFrame:
    """Rank each season's teams by points, goal difference and goals, with their last five results."""
    appearances = explode_appearances(matches, [*FIXTURE_KEYS, "fixture_ts_utc"])
    team_totals = appearances.groupBy(TEAM_KEYS).agg(
        count("*").alias("played"),
        expr("count_if(win_int = 1) AS wins"),
        expr("count_if(win_int = 0) AS draws"),
        expr("count_if(win_int = -1) AS losses"),
        F.sum("gf").alias("gf"),
        F.sum("ga").alias("ga"),
        expr("sum(gf) - sum(ga) AS goal_diff"),
        F.sum(points()).alias("points"),
    )
    # Rank distinct totals rather than teams to keep window partitions small in very large leagues.
    rank_cols = ["points", "goal_diff", "gf"]
    rank_window = Window.partitionBy(SEASON_KEYS).orderBy(
        *(desc(name) for name in rank_cols)
    )
    position = F.sum("count").over(rank_window) - col("count") + 1
    positions = (
        team_totals.groupBy(*SEASON_KEYS, *rank_cols)
        .count()
        .withColumn("table_position", position)
    )

    recency_order = [desc("fixture_ts_utc"), asc("is_home"), desc("fixture_id")]
    results_expr = "sort_array(collect_list(struct(place, elt(2 - win_int, 'W', 'D', 'L') AS r)), false)"
    recent_results = (
        top_n_per_key(appearances, TEAM_KEYS, recency_order, FORM_LENGTH)
        .groupBy(TEAM_KEYS)
        .agg(expr(f"array_join({results_expr}.r, '') AS last_five"))
    )
    return (
        team_totals.join(recent_results, TEAM_KEYS)
        .join(positions, [*SEASON_KEYS, *rank_cols])
        .select(
            *TEAM_KEYS,
            "table_position",
            *team_totals.columns[len(TEAM_KEYS) :],
            "last_five",
        )
    )


def compute_table_positions(matches: DataFrame) -> DataFrame:
    """Compute both teams' matches played, points, position and gap to the leader before match day.

    This avoids building a full league table per day. Points never decrease, so the teams with more
    than p points are exactly those that passed level p on an earlier day, and at most three levels
    are passed per match. All windows run over daily aggregates, regardless of matches per day.
    """
    appearances = explode_appearances(
        matches.withColumn("day", to_utc_date("fixture_ts_utc")), [*FIXTURE_KEYS, "day"]
    )
    cumulative_window = Window.partitionBy(TEAM_KEYS).orderBy("day")
    team_days = materialize(
        appearances.groupBy(*TEAM_KEYS, "day")
        .agg(count("*").alias("matches"), F.sum(points()).alias("gained"))
        .select(
            *TEAM_KEYS,
            "day",
            "gained",
            (F.sum("matches").over(cumulative_window) - col("matches")).alias("played"),
            (F.sum("gained").over(cumulative_window) - col("gained")).alias("points"),
        ),
        most_gained=expr("zeroifnull(max(gained))"),
    )

    def build_prior_days_window(*keys: str) -> WindowSpec:
        window = Window.partitionBy(*SEASON_KEYS, *keys).orderBy("day")
        return window.rowsBetween(Window.unboundedPreceding, -1)

    level_keys = [*SEASON_KEYS, "points", "day"]
    teams_ahead = (
        _explode_points_levels(team_days.rows, team_days.metrics["most_gained"])
        .groupBy(level_keys)
        .agg(count_if("passed").alias("passes"))
        .select(
            *level_keys,
            F.sum("passes")
            .over(build_prior_days_window("points"))
            .alias("teams_ahead"),
        )
    )
    leader_points = (
        team_days.rows.groupBy(*SEASON_KEYS, "day")
        .agg(expr("max(points + gained) AS best"))
        .select(
            *SEASON_KEYS,
            "day",
            F.max("best").over(build_prior_days_window()).alias("top_points"),
        )
    )
    daily_standings = team_days.rows.join(teams_ahead, level_keys).join(
        leader_points, [*SEASON_KEYS, "day"]
    )
    return appearances.join(daily_standings, [*TEAM_KEYS, "day"]).selectExpr(
        *APPEARANCE_KEYS,
        "played",
        "points",
        "zeroifnull(teams_ahead) + 1 AS table_position",
        "zeroifnull(top_points) - points AS points_behind",
    )


def _explode_points_levels(team_days: DataFrame, max_daily_points: int) -> DataFrame:
    """Explode each team-day into one row per points level, flagging the levels the team `passed`."""
    chunk_size = get_max_group_rows(team_days.sparkSession)
    last_level_expr = "greatest(points, points + gained - 1)"
    chunks = team_days.withColumn(
        "foot", expr(f"explode(sequence(points, {last_level_expr}, {chunk_size}))")
    )
    if max_daily_points > chunk_size:
        chunks = chunks.repartition(
            get_parallelism(team_days.sparkSession), *TEAM_KEYS, "foot"
        )
    return chunks.selectExpr(
        *SEASON_KEYS,
        "day",
        "gained > 0 AS passed",
        f"explode(sequence(foot, least({last_level_expr}, foot + {chunk_size - 1}))) AS points",
    )


def find_streaks(matches: DataFrame) -> DataFrame:
    """Find all winning and unbeaten streaks, flagging the ongoing and longest ones."""
    kinds = ["win", "unbeaten"]
    streak_counters = {
        f"{kind}_runs": total(
            f"IF(prev_win_int {STREAK_CONDITIONS[kind]}, 0, int(win_int {STREAK_CONDITIONS[kind]}))"
        )
        for kind in kinds
    }
    numbered = (
        with_lag_columns(build_team_histories(matches), ["win_int"])
        .running(**streak_counters)
        .rows()
    )
    stack_args = ", ".join(
        f"'{kind}', {kind}_runs, win_int {STREAK_CONDITIONS[kind]}" for kind in kinds
    )
    unpivoted = numbered.selectExpr(
        "*", f"stack({len(kinds)}, {stack_args}) AS (kind, run_number, in_run)"
    ).where("run_number > 0")

    # Each group also includes the matches between its streak and the next; an ongoing streak has none.
    position_expr = "IF(in_run, position, NULL)"
    aggregated = unpivoted.groupBy(*TEAM_KEYS, "kind", "run_number").agg(
        expr("count_if(in_run) AS run_length"),
        expr(f"min_by(fixture_id, {position_expr}) AS first_fixture_id"),
        expr(f"max_by(fixture_id, {position_expr}) AS last_fixture_id"),
        expr(f"min_by(fixture_ts_utc, {position_expr}) AS started_at"),
        expr(f"max_by(fixture_ts_utc, {position_expr}) AS ended_at"),
        expr("bool_and(in_run) AS ongoing"),
    )
    streaks = materialize(aggregated).rows
    max_lengths = streaks.groupBy(*TEAM_KEYS, "kind").agg(
        F.max("run_length").alias("longest")
    )
    return streaks.join(max_lengths, [*TEAM_KEYS, "kind"]).selectExpr(
        *streaks.columns, "run_length = longest AS is_longest"
    )
