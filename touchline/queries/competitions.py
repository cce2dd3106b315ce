"""Queries on standings, outcome rates, teams and ratings."""

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import outcome_rates, standings, teams
from touchline.queries import inputs
from touchline.ratings import elo, projection, strengths


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every season's league table.

    One row per team with its record, its position by points, goal difference and goals, and its
    last five results.
    """
    return standings.build_league_tables(inputs.read_valid_matches(spark, data_dir))


def prematch_table_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' points and table position as of the start of each match day.

    Only earlier days are included, which prevents target leakage. One row per team and match.
    """
    return standings.compute_table_positions(inputs.read_valid_matches(spark, data_dir))


def team_streak_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every winning and unbeaten streak.

    One row per streak with its start and end, whether it is ongoing and whether it is the team's
    longest of the season.
    """
    return standings.find_streaks(inputs.read_valid_matches(spark, data_dir))


def outcome_base_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome base rates, with subtotals, as a baseline for models.

    One row per league and season, per league, per season and overall; a null key marks a total.
    """
    return outcome_rates.compute_base_rates(inputs.read_valid_matches(spark, data_dir))


def outcome_by_form_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates bucketed by the difference in last-five points.

    If form is predictive, the home win rate rises with the gap. One row per season and bucket.
    """
    return outcome_rates.compute_rates_by_form_gap(
        inputs.read_valid_matches(spark, data_dir)
    )


def halftime_fulltime_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition matrix from half-time to full-time outcomes.

    One row per league and half-time outcome. Serves as a baseline for in-play models.
    """
    return outcome_rates.compute_halftime_matrix(
        inputs.read_valid_matches(spark, data_dir)
    )


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team dimension table with names and home venues.

    Team names in fixtures change over time and vary in spelling, so this provides one row per team
    id to join against.
    """
    return teams.build_team_dimension(inputs.read_current_silver(spark, data_dir))


def team_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into connected components of the match graph.

    Ratings are relative, so they are only comparable between teams in the same component. One row
    per team.
    """
    return teams.find_team_components(inputs.read_valid_matches(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' pre-match Elo ratings.

    Elo measures long-term form adjusted for opponent strength. Each league is rated independently,
    across its seasons. One row per match.
    """
    return elo.compute_prematch_ratings(inputs.read_valid_matches(spark, data_dir))


def cross_league_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each season's team strengths on a common scale across leagues.

    Cups and friendlies link the leagues, so a Bradley-Terry model can compare teams that never
    play each other. One row per season and team.
    """
    return strengths.fit_season_strengths(inputs.read_valid_matches(spark, data_dir))


def attack_defence_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team's attack and defence, adjusted for opponents and home advantage.

    Both are multipliers on the league's baseline goal rate, so a lower defence value is better.
    One row per league, season and team.
    """
    return strengths.fit_attack_and_defence(inputs.read_valid_matches(spark, data_dir))


def season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every unfinished season over its remaining fixtures.

    Goals are modelled from the teams' attack and defence ratings to date. One row per team with its
    expected final points and its probabilities of finishing first and last.
    """
    return projection.project_seasons(inputs.read_current_silver(spark, data_dir))
