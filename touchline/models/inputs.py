"""Feature engineering for the pre-match models.

Features cover a team's history across all competitions and seasons, and use only matches that
kicked off strictly earlier. Played and unplayed fixtures share the same feature code. Form columns
are prefixed `overall_` to distinguish them from the feature table's per-league, per-season ones.

Histories keep the raw scores. Outliers such as a 100-goal typo are damped only in a model's saved
feature stages, by s * asinh(x / s): near x for typical values, logarithmic beyond, never clipped.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from touchline.functions.outcomes import labels, result_sign
from touchline.operators.sequences import Sequences, total
from touchline.plans.features import (
    KICK_OFF_COLUMNS,
    with_form_as_of_kick_off,
    with_prematch_form,
)
from touchline.plans.form import (
    FORM_LENGTH,
    window_columns,
    with_form_columns,
    with_recent_form,
)
from touchline.schemas import FIXTURE_KEYS, SIDES

FeatureExprs = Mapping[str, str]
"""Mapping from feature name to a SQL expression that never returns null."""

# Probability column and 1X2 label for each of the three outcomes.
OUTCOME_PROB_COLUMNS = ("p_home", "p_draw", "p_away")
OUTCOME_LABELS = ("1", "X", "2")

# The match columns required by the models.
RESULT_COLUMNS = [*FIXTURE_KEYS, *KICK_OFF_COLUMNS, "goals_home", "goals_away"]

# The scale s of the asinh transform, in goals per match above or below the average.
_CAREER_SCALE, _FORM_SCALE = 0.3, 1.0
# Weight of the prior, in matches, that shrinks a team's career averages towards the mean.
_PRIOR_MATCHES = 10
_PRIOR_MEANS = {"gf_avg": 1.35, "ga_avg": 1.35, "points_avg": 1.37}
_STREAK_COLUMNS = ("streak_wins", "streak_unbeaten")

_CAREER_TOTALS = {
    "career_played": total("1"),
    "career_gf": total(f"gf - {_PRIOR_MEANS['gf_avg']}D"),
    "career_ga": total(f"ga - {_PRIOR_MEANS['ga_avg']}D"),
    "career_result": total("win_int"),
}


def outcome_index() -> Column:
    """Return the match result as a class index into `OUTCOME_PROB_COLUMNS`."""
    return 1 - result_sign("goals_home", "goals_away")


def build_training_examples(
    matches: DataFrame, other_lengths: Sequence[int] = (), at_most: int | None = None
) -> DataFrame:
    """Return `matches` with labels and both teams' pre-match form and career totals.

    Form is computed over the last five matches and over each window length in `other_lengths`.
    `at_most` is a known upper bound on the number of matches per team.
    """
    results = matches.select(RESULT_COLUMNS)
    add_stats = partial(_with_post_match_stats, other_lengths=other_lengths)
    features_df = with_prematch_form(
        results,
        ["team_id"],
        add_stats,
        _get_history_column_names(other_lengths),
        at_most,
    )
    return features_df.withColumns({**labels(), "outcome": outcome_index()})


def with_history_features(
    fixtures: DataFrame, matches: DataFrame, other_lengths: Sequence[int] = ()
) -> DataFrame:
    """Add pre-match form and career totals from `matches` to played or unplayed `fixtures`."""
    add_stats = partial(_with_post_match_stats, other_lengths=other_lengths)
    return with_form_as_of_kick_off(
        fixtures,
        matches,
        ["team_id"],
        add_stats,
        _get_history_column_names(other_lengths),
    )


def _get_form_column_names(other_lengths: Sequence[int]) -> list[str]:
    lengths = (FORM_LENGTH, *other_lengths)
    return [
        *(f"l{length}_{metric}" for length in lengths for metric in _PRIOR_MEANS),
        *_STREAK_COLUMNS,
    ]


def _get_history_column_names(other_lengths: Sequence[int]) -> list[str]:
    return [
        *(f"overall_{name}" for name in _get_form_column_names(other_lengths)),
        *_CAREER_TOTALS,
    ]


def _with_post_match_stats(
    history: Sequences, other_lengths: Sequence[int]
) -> Sequences:
    """Add a team's form and career totals as of the end of each match."""
    for length in other_lengths:
        form = with_recent_form(history, length, after_match=True)
        history = form.with_columns(window_columns(length))
    history = with_form_columns(history, after_match=True).running(**_CAREER_TOTALS)
    return history.with_columns(
        {f"overall_{name}": col(name) for name in _get_form_column_names(other_lengths)}
    )


def _asinh_scale_expr(deviation_sql: str, scale: float) -> str:
    return f"{scale} * asinh(zeroifnull({deviation_sql}) / {scale})"


def _build_career_feature_exprs(side: str) -> FeatureExprs:
    """Build centred career averages of goals for, goals against and result, shrunk for new teams."""
    names = (f"{side}_career_{metric}" for metric in ("gf", "ga", "result"))
    smoothed_count_sql = f"({side}_career_played + {_PRIOR_MATCHES})"
    return {
        name: _asinh_scale_expr(f"{name} / {smoothed_count_sql}", _CAREER_SCALE)
        for name in names
    }


def _build_form_feature_exprs(side: str, window_length: int) -> FeatureExprs:
    """Build centred last-N averages and both streak features. All are zero without history."""
    prior_means = {
        f"{side}_overall_l{window_length}_{metric}": mean
        for metric, mean in _PRIOR_MEANS.items()
    }
    streak_cols = (f"{side}_overall_{streak}" for streak in _STREAK_COLUMNS)
    return {
        **{
            name: _asinh_scale_expr(f"{name} - {mean}D", _FORM_SCALE)
            for name, mean in prior_means.items()
        },
        **{name: f"log1p(zeroifnull({name}))" for name in streak_cols},
    }


def build_standard_feature_exprs(window_length: int = FORM_LENGTH) -> FeatureExprs:
    """Build the feature expressions used by the published models."""
    feature_groups = [
        *map(_build_career_feature_exprs, SIDES),
        *(_build_form_feature_exprs(side, window_length) for side in SIDES),
    ]
    return {name: sql for group in feature_groups for name, sql in group.items()}
