"""Queries on pre-match team form."""

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import form, point_in_time, wider_form
from touchline.queries import inputs
from touchline.sources.tables import read_table


def team_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each finished fixture into one row per team, with the team's previous result.

    All form features are built from these rows, which hold the team's goals for and against,
    result and match number.
    """
    return form.build_team_rows(inputs.read_finished_fixtures(spark, data_dir))


def team_form_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pre-match form over the last 3, 5 and 10 matches.

    One row per team, match and window length, to show which length predicts best.
    """
    return form.compute_form_windows(inputs.read_finished_fixtures(spark, data_dir))


def prematch_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's actual streak lengths before each match.

    One row per team and match with its winning, unbeaten, losing and winless streaks. The feature
    table's streak values are higher by one.
    """
    return form.compute_prematch_streaks(inputs.read_finished_fixtures(spark, data_dir))


def home_away_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home team's home form and the away team's away form.

    Some teams are strong only at home, which overall form does not capture. One row per team and
    match.
    """
    return form.compute_home_away_form(inputs.read_valid_matches(spark, data_dir))


def cross_competition_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute form, rest and match load across all leagues, cups and seasons.

    League form resets every season and excludes matches in other competitions. One row per team
    and match.
    """
    return wider_form.compute_cross_competition_form(
        inputs.read_valid_matches(spark, data_dir)
    )


def decayed_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted season-to-date form.

    Unlike last-five form, it does not jump when an old match leaves the window. One row per team
    and match.
    """
    return wider_form.compute_decayed_averages(
        inputs.read_valid_matches(spark, data_dir)
    )


def head_to_head_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the two teams' last five meetings before each match.

    One row per match, from the home team's perspective, across all leagues and seasons.
    """
    return wider_form.compute_head_to_head(inputs.read_valid_matches(spark, data_dir))


def opponent_strength_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strength of schedule from the pre-match form of each team's recent opponents.

    This distinguishes wins over weak teams from wins over strong ones. One row per team and match.
    """
    return wider_form.compute_opponent_strength(
        inputs.read_valid_matches(spark, data_dir)
    )


def point_in_time_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time form using only the results available at kick-off.

    Form computed retrospectively leaks late-arriving results and corrections that were unknown at
    the time. One row per team and fixture.
    """
    return point_in_time.compute_point_in_time_form(
        read_table(spark, data_dir, "fixture_updates")
    )


def form_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often retrospective form differs from point-in-time form at kick-off.

    One row per season. Where the rate is high, models should be trained on `point_in_time_form`.
    """
    return point_in_time.measure_form_leakage(
        read_table(spark, data_dir, "fixture_updates")
    )
