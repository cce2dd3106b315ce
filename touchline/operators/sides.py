"""Reshape between one row per fixture and one row per team appearance."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, isnotnull, least, zeroifnull

from touchline.functions.outcomes import result_sign
from touchline.operators.sizing import reorder_sort_keys

_EXPLODE_SIDES_EXPR = """inline(array(
    struct(true AS is_home, home_team_id AS team_id, away_team_id AS opp_id,
           goals_home AS gf, goals_away AS ga),
    struct(false AS is_home, away_team_id AS team_id, home_team_id AS opp_id,
           goals_away AS gf, goals_home AS ga)))"""


def explode_appearances(fixtures: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode each fixture into one row per team in a single scan, dropping null team ids.

    The output has `keep_columns` plus `is_home`, `team_id`, `opp_id`, the goals for and
    against as `gf` and `ga`, and the result as `win_int` (1, 0 or -1).
    """
    return (
        fixtures.selectExpr(*keep_columns, _EXPLODE_SIDES_EXPR)
        .where("team_id IS NOT NULL")
        .withColumn("win_int", result_sign("gf", "ga"))
    )


def pivot_sides(
    appearances: DataFrame, keys: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Pivot appearances to one row per fixture, with `columns` as `home_*` and `away_*`."""
    columns = list(columns)
    home_exprs = [
        expr(f"max(IF(is_home, {name}, NULL)) AS home_{name}") for name in columns
    ]
    away_exprs = [
        expr(f"max(IF(is_home, NULL, {name})) AS away_{name}") for name in columns
    ]
    return appearances.groupBy(reorder_sort_keys(keys)).agg(*home_exprs, *away_exprs)


def appearances_to_fixtures(
    appearances: DataFrame, keep_columns: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Invert `explode_appearances`, pivoting `columns` to `home_*` and `away_*`.

    Teams and goals are derived from the appearances, so no join is needed. `keep_columns` must
    uniquely identify a fixture.
    """
    fixture_columns = {
        "home_team_id": expr("IF(is_home, team_id, opp_id)"),
        "away_team_id": expr("IF(is_home, opp_id, team_id)"),
        "goals_home": expr("IF(is_home, gf, ga)"),
        "goals_away": expr("IF(is_home, ga, gf)"),
    }
    return pivot_sides(
        appearances.withColumns(fixture_columns),
        [*fixture_columns, *keep_columns],
        columns,
    )


def with_both_sides(
    fixtures: DataFrame,
    appearances: DataFrame,
    scope: Sequence[str],
    columns: Iterable[str],
) -> DataFrame:
    """Join appearance `columns` onto fixtures as `home_*` and `away_*`, null where unmatched.

    Fixture ids must be unique within `scope`. The join is null-safe on `fixture_id`, so each
    scope may also have one fixture with a null id.
    """
    null_safe_id = {"_has_id": isnotnull("fixture_id"), "_id": zeroifnull("fixture_id")}
    join_keys = [*scope, *null_safe_id]
    # This table has one row per fixture, so force a sort-merge join whatever its estimated size.
    pivoted = pivot_sides(
        appearances.withColumns(null_safe_id), join_keys, columns
    ).hint("merge")
    return (
        fixtures.withColumns(null_safe_id)
        .join(pivoted, reorder_sort_keys(join_keys), "left")
        .drop(*null_safe_id)
    )


def with_team_pair_key(fixtures: DataFrame) -> DataFrame:
    """Add `low_team` and `high_team`, a team pair key independent of which team is at home."""
    team_columns = ("home_team_id", "away_team_id")
    return fixtures.withColumns(
        {"low_team": least(*team_columns), "high_team": greatest(*team_columns)}
    )
