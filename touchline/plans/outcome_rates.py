"""Match outcome rates: overall, by form gap and by half-time score."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from touchline.functions.outcomes import bucketize, over_line, result_sign
from touchline.operators.sides import pivot_sides
from touchline.plans.form import FORM_LENGTH, build_team_histories, with_recent_form
from touchline.schemas import FIXTURE_KEYS, SEASON_KEYS

# Bucket edges and labels for the form gap: home minus away points over the last five matches.
GAP_EDGES = (-math.inf, -7, -3, 2, 6, math.inf)
GAP_BUCKETS = (-2, -1, 0, 1, 2)


def _outcome_indicators() -> dict[str, Column]:
    return {
        "home_rate": expr("int(goals_home > goals_away)"),
        "draw_rate": expr("int(goals_home = goals_away)"),
        "away_rate": expr("int(goals_home < goals_away)"),
        "ou25_rate": over_line(),
    }


def compute_base_rates(matches: DataFrame) -> DataFrame:
    """Compute outcome rates and mean goals per league and season. Subtotal rows have null keys."""
    measures = {
        **_outcome_indicators(),
        "goals_home_avg": expr("double(goals_home)"),
        "goals_away_avg": expr("double(goals_away)"),
    }
    # Pre-aggregate by season so the cube does not expand every match into four rows.
    season_totals = matches.groupBy(SEASON_KEYS).agg(
        count("*").alias("matches"),
        *(F.sum(v).alias(name) for name, v in measures.items()),
    )
    return season_totals.cube(*SEASON_KEYS).agg(
        F.sum("matches").alias("matches"),
        *(expr(f"sum({name}) / sum(matches) AS {name}") for name in measures),
    )


def compute_rates_by_form_gap(
    matches: DataFrame, by: Sequence[str] = ("season",)
) -> DataFrame:
    """Compute outcome rates by last-five points gap, where both teams have five prior matches."""
    form_df = (
        with_recent_form(build_team_histories(matches))
        .rows()
        .where(f"played = {FORM_LENGTH}")
    )
    gaps = pivot_sides(form_df, FIXTURE_KEYS, ["points", "gf"]).selectExpr(
        *SEASON_KEYS,
        "home_points - away_points AS gap",
        "home_gf AS goals_home",
        "away_gf AS goals_away",
    )
    bucket = bucketize(col("gap"), GAP_EDGES, GAP_BUCKETS).alias("gap_bucket")
    rates = (
        avg(outcome).alias(name) for name, outcome in _outcome_indicators().items()
    )
    match_count = count("*").alias("matches")
    return gaps.where("gap IS NOT NULL").groupBy(*by, bucket).agg(match_count, *rates)


def compute_halftime_matrix(matches: DataFrame) -> DataFrame:
    """Count full-time outcomes per league and half-time outcome, with the share unchanged."""
    outcomes = matches.select(
        "league",
        result_sign("score_ht_home", "score_ht_away").alias("at_break"),
        result_sign("goals_home", "goals_away").alias("at_end"),
    ).where("at_break IS NOT NULL")
    return outcomes.groupBy(
        "league", expr("elt(2 - at_break, '1', 'X', '2') AS halftime")
    ).agg(
        count("*").alias("matches"),
        expr("count_if(at_end = 1) AS ended_home"),
        expr("count_if(at_end = 0) AS ended_draw"),
        expr("count_if(at_end = -1) AS ended_away"),
        expr("avg(int(at_end = at_break)) AS held_rate"),
    )
