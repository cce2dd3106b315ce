"""Season-level team strengths, fitted jointly to all matches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from touchline.operators.sides import explode_appearances
from touchline.operators.sizing import broadcast_if_small
from touchline.plans.silver import filter_plausible_scores
from touchline.ratings.solver import PairModel, fit
from touchline.schemas import SEASON_KEYS, TEAM_KEYS

# A prior of ten draws against an average team keeps an unbeaten team's strength finite.
BRADLEY_TERRY = PairModel(
    expected=lambda rating, opp_rating: rating / (rating + opp_rating),
    slope=lambda rating, opp_rating: rating
    / (rating + opp_rating)
    * (opp_rating / (rating + opp_rating)),
    coupling=-1,
    prior_weight=10.0,
    prior_observed=5.0,
)

# A prior of five goals, scored as expected, shrinks teams with few matches towards the mean.
POISSON_GOALS = PairModel(
    expected=lambda rating, opp_rating: rating * opp_rating,
    slope=lambda rating, opp_rating: rating * opp_rating,
    coupling=1,
    prior_weight=5.0,
    prior_observed=5.0,
)

_ATTACK, _DEFENCE = 0, 1


def fit_season_strengths(matches: DataFrame) -> DataFrame:
    """Fit each team's Bradley-Terry strength per season, on a common scale across all leagues."""
    terms = explode_appearances(matches, ["season"]).selectExpr(
        "*",
        "0L AS role",
        "0L AS opp_role",
        "1 AS weight",
        "(win_int + 1) / 2 AS observed",
    )
    return fit(terms, ["season"], BRADLEY_TERRY).selectExpr(
        "season", "team_id", "played", "observed AS score", "value AS strength"
    )


def compute_goal_baselines(matches: DataFrame) -> DataFrame:
    """Compute the mean home and away goals per league and season."""
    return matches.groupBy(SEASON_KEYS).agg(
        avg("goals_home").alias("home_base"), avg("goals_away").alias("away_base")
    )


def fit_attack_and_defence(matches: DataFrame) -> DataFrame:
    """Fit each team's scoring and conceding multipliers relative to its league and season average.

    A team's expected goals are the home or away baseline times its `attack` times the opponent's
    `defence`.
    """
    matches = filter_plausible_scores(matches)
    with_baselines = matches.join(
        broadcast_if_small(compute_goal_baselines(matches)), SEASON_KEYS
    )
    appearances = explode_appearances(
        with_baselines, [*SEASON_KEYS, "home_base", "away_base"]
    )
    terms = appearances.selectExpr(
        *TEAM_KEYS,
        "opp_id",
        f"""stack(2, {_ATTACK}L, {_DEFENCE}L, IF(is_home, home_base, away_base), gf,
                     {_DEFENCE}L, {_ATTACK}L, IF(is_home, away_base, home_base), ga)
            AS (role, opp_role, weight, observed)""",
    )
    return (
        fit(terms, SEASON_KEYS, POISSON_GOALS)
        .groupBy(*TEAM_KEYS, "played")
        .agg(
            expr(f"max(IF(role = {_ATTACK}, value, NULL)) AS attack"),
            expr(f"max(IF(role = {_DEFENCE}, value, NULL)) AS defence"),
        )
    )
