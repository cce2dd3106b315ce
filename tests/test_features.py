"""Test the feature table against manually calculated results."""

from itertools import takewhile

import pandas as pd
import pytest

from tests.building import at, make_fixture, make_df
from tests.comparing import assert_same_rows, get_query_plan, to_records
from touchline.plans.features import build_feature_table, build_upcoming_features
from touchline.plans.form import build_team_histories, with_form_columns
from touchline.plans.wider_form import compute_decayed_averages
from touchline.queries import inputs
from touchline.queries import inputs
from touchline.queries.form import team_form_windows
from touchline.schemas import FEATURE_COLUMNS, FOLDER_COLUMNS, FORM_FEATURES, TEAM_KEYS

SCORES = [(2, 0), (1, 0), (1, 1), (0, 2), (3, 1), (2, 1), (0, 0)]
SEASON = [make_fixture(i, 1, 10 + i, goals) for i, goals in enumerate(SCORES)]


def features(spark, rows):
    return build_feature_table(make_df(spark, "silver_fixtures", rows)).orderBy(
        "fixture_id"
    )


def test_season_features_match_expected_values(spark):
    actual = features(spark, SEASON).toArrow().to_pydict()
    assert actual["home_l5_gf_sum"] == [None, 2, 3, 4, 4, 7, 7]
    assert actual["home_l5_ga_sum"] == [None, 0, 0, 1, 3, 4, 5]
    assert actual["home_l5_wins"] == [0, 1, 2, 2, 2, 3, 3]
    assert actual["home_l5_draws"] == [0, 0, 0, 1, 1, 1, 1]
    assert actual["home_l5_losses"] == [0, 0, 0, 0, 1, 1, 1]
    assert actual["home_l5_points_avg"] == [None, 3, 3, 7 / 3, 1.75, 2, 2]
    assert actual["home_l5_win_rate"] == [None, 1, 1, 2 / 3, 0.5, 0.6, 0.6]
    assert actual["home_streak_wins"] == [0, 2, 3, 0, 0, 2, 3]
    assert actual["home_streak_unbeaten"] == [0, 2, 3, 4, 0, 2, 3]
    assert actual["label_1x2"] == list("11X211X")
    assert actual["label_ou25"] == [0, 0, 0, 0, 1, 1, 0]


def test_window_features_match_pandas_reference(spark, messy_dir):
    def compute_expected_form(matches: pd.DataFrame) -> pd.DataFrame:
        matches = matches.sort_values("position")
        margins = list(matches.gf - matches.ga)
        reversed_histories = [margins[:index][::-1] for index in range(len(margins))]
        streaks = [
            len(list(takewhile(lambda margin: margin >= 0, history)))
            for history in reversed_histories
        ]
        return matches.assign(
            l5_wins=[
                float(sum(margin > 0 for margin in history[:5]))
                for history in reversed_histories
            ],
            l5_draws=[float(history[:5].count(0)) for history in reversed_histories],
            streak_unbeaten=[streak + 1 if streak else 0 for streak in streaks],
        )

    form_df = with_form_columns(
        build_team_histories(inputs.read_finished_fixtures(spark, messy_dir))
    ).rows()
    form_df = form_df.select(
        *TEAM_KEYS, "position", "gf", "ga", "l5_wins", "l5_draws", "streak_unbeaten"
    )
    assert_same_rows(
        form_df.groupBy(TEAM_KEYS).applyInPandas(compute_expected_form, form_df.schema),
        form_df,
    )


def test_form_excludes_current_match_future_matches_and_other_seasons(spark):
    modified_fixtures = [
        *SEASON[:4],
        *(row | {"goals_home": 0, "goals_away": 9} for row in SEASON[4:]),
        make_fixture(20, status_short="AET", fixture_ts_utc=at(1.5)),
        make_fixture(21, season=2022, fixture_ts_utc=at(-1)),
        make_fixture(22, league=8, fixture_ts_utc=at(-1)),
    ]
    expected_df, actual_df = (
        features(spark, rows)
        .where("fixture_id <= 4")
        .select("fixture_id", *FORM_FEATURES)
        for rows in (SEASON, modified_fixtures)
    )
    assert_same_rows(actual_df, expected_df)


def test_upcoming_features_match_training_features(spark):
    fixtures = [*SEASON[:-1], SEASON[-1] | {"status_short": "NS"}]
    upcoming_df = build_upcoming_features(make_df(spark, "silver_fixtures", fixtures))
    assert_same_rows(
        upcoming_df,
        features(spark, SEASON).where("fixture_id = 6").select(upcoming_df.columns),
    )


def test_season_without_results_preserves_schema(spark):
    features_df = features(spark, [make_fixture(1, status_short="NS")])
    assert features_df.dtypes == [*FOLDER_COLUMNS.items(), *FEATURE_COLUMNS.items()]
    assert len(FEATURE_COLUMNS) == 47 and features_df.count() == 0


@pytest.mark.parametrize("decay", [0.8, 0.05])
def test_decayed_averages_match_reference_across_blocks(spark, decay):
    rows = [make_fixture(i, goals=(i * 7 % 5, 1)) for i in range(4000)]
    form_df = compute_decayed_averages(make_df(spark, "silver_fixtures", rows), decay)
    actual = [
        row["gf_avg"]
        for row in to_records(form_df.where("is_home").orderBy("fixture_id"))
    ]
    expected = [None]
    weighted_goals = 0.0
    total_weight = 0.0
    for row in rows[:-1]:
        weighted_goals = row["goals_home"] + decay * weighted_goals
        total_weight = 1 + decay * total_weight
        expected.append(pytest.approx(weighted_goals / total_weight, rel=1e-11))
    assert actual == expected


def test_all_window_lengths_share_one_pruned_scan_and_one_shuffle(spark, messy_dir):
    plan = get_query_plan(team_form_windows(spark, messy_dir))
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1
    assert "venue_name" not in plan
    assert "EqualTo(status_short,FT)" in plan


def test_feature_table_uses_two_filtered_scans_and_three_shuffles(spark, messy_dir):
    plan = get_query_plan(
        build_feature_table(
            inputs.read_current_silver_as_stored(spark, messy_dir), at_most=1000
        )
    )
    assert plan.count("FileScan") == plan.count("EqualTo(status_short,FT)") == 2
    assert plan.count("Exchange hashpartitioning") == 3
