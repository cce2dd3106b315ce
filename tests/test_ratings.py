"""Tests for single-task and distributed ratings against Python reference implementations."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tests.building import write_input_file, make_fixture, make_df
from tests.comparing import assert_same_rows, get_query_plan, to_records, run_sql
from touchline.queries import competitions
from touchline.ratings import projection, solver
from touchline.ratings.projection import project_seasons
from touchline.ratings.strengths import fit_attack_and_defence, fit_season_strengths


@pytest.fixture(scope="module")
def matches(messy_dir) -> list[dict]:
    sql = "-- uses: matches\nSELECT * FROM matches"
    rows = run_sql(messy_dir, sql).to_pylist()
    return sorted(
        rows, key=lambda m: (m["fixture_ts_utc"], m["season"], m["fixture_id"])
    )


def home_score(match: dict) -> float:
    return (np.sign(match["goals_home"] - match["goals_away"]) + 1) / 2


def test_strengths_converge_when_one_team_wins_thousands_of_rematches(spark):
    df = make_df(spark, "silver_fixtures", [make_fixture(n) for n in range(5000)])
    winner, loser = (
        row["strength"]
        for row in to_records(fit_season_strengths(df).orderBy("team_id"))
    )
    expected_score = 10 * winner / (winner + 1) + 5000 * winner / (winner + loser)
    assert expected_score == pytest.approx(5005, abs=1e-3)
    assert winner * loser == pytest.approx(1, 2e-3)


def test_season_strengths_are_independent_of_other_seasons(spark):
    season_rows = [make_fixture(n, n % 3, 3, goals=(n % 4, 1)) for n in range(12)]
    other_rows = [make_fixture(n, season=2022) for n in range(60)]
    season_df, combined_df = (
        make_df(spark, "silver_fixtures", rows)
        for rows in (season_rows, season_rows + other_rows)
    )
    assert_same_rows(
        fit_season_strengths(combined_df).where("season = 2023"),
        fit_season_strengths(season_df),
    )


def test_projection_matches_exact_enumeration_of_outcomes(spark):
    results = [make_fixture(n, n % 4, (n + 1) % 4, (n % 3, 1)) for n in range(8)]
    pairs = [(0, 2), (1, 0), (2, 9), (9, 1)]
    unplayed = [
        make_fixture(20 + n, *pair, status_short="PST") for n, pair in enumerate(pairs)
    ]
    ignored = [make_fixture(1, league=8), make_fixture(1, league=9, status_short="NS")]
    ignored += [
        make_fixture(None, status_short="NS"),
        make_fixture(30, 1, 1, status_short="NS"),
    ]
    ratings = to_records(
        fit_attack_and_defence(make_df(spark, "silver_fixtures", results))
    )
    ratings_by_team = defaultdict(
        lambda: {"attack": 1, "defence": 1}, {r["team_id"]: r for r in ratings}
    )

    def compute_goal_pmf(side, team, opponent):
        mean = np.mean([m[f"goals_{side}"] for m in results])
        mean *= ratings_by_team[team]["attack"] * ratings_by_team[opponent]["defence"]
        return np.exp(-mean) * np.cumprod([1, *(mean / np.arange(1, 40))])

    def enumerate_outcomes(home, away):
        score_probs = np.outer(
            compute_goal_pmf("home", home, away), compute_goal_pmf("away", away, home)
        )
        probabilities = (
            np.tril(score_probs, -1).sum(),
            np.trace(score_probs),
            np.triu(score_probs, 1).sum(),
        )
        return zip(probabilities, ({home: 3}, {home: 1, away: 1}, {away: 3}))

    points = Counter({9: 0})
    expected = defaultdict(lambda: np.zeros(3))
    for m in results:
        match_points = {1: (3, 0), 0.5: (1, 1), 0: (0, 3)}[home_score(m)]
        points.update(dict(zip((m["home_team_id"], m["away_team_id"]), match_points)))
    for scenario in product(*(enumerate_outcomes(*pair) for pair in pairs)):
        probabilities, points_awarded = zip(*scenario)
        final_points = np.array(
            [
                points[team] + sum(p.get(team, 0) for p in points_awarded)
                for team in points
            ]
        )
        is_first = final_points == final_points.max()
        is_last = final_points == final_points.min()
        for team, *outcome in zip(
            points, final_points, is_first / is_first.sum(), is_last / is_last.sum()
        ):
            expected[team] += np.prod(probabilities) * np.array(outcome)

    rows = project_seasons(
        make_df(spark, "silver_fixtures", results + unplayed + ignored)
    ).collect()
    assert sorted(row.team_id for row in rows) == sorted(points)
    for row in rows:
        assert row.points == points[row.team_id]
        assert row.remaining == sum(row.team_id in pair for pair in pairs)
        assert row.expected_points == pytest.approx(expected[row.team_id][0])
        assert (row.p_first, row.p_last) == pytest.approx(
            expected[row.team_id][1:], abs=0.03
        )
    assert np.sum([(row.p_first, row.p_last) for row in rows], axis=0) == pytest.approx(
        1
    )


def test_goalless_season_rates_all_teams_as_average(spark):
    ratings = to_records(
        fit_attack_and_defence(
            make_df(spark, "silver_fixtures", [make_fixture(1, goals=(0, 0))])
        )
    )
    assert [(row["attack"], row["defence"]) for row in ratings] == [(1, 1), (1, 1)]


def test_teams_are_grouped_into_connected_components(spark, tmp_path):
    pairs = [(5, 3), (3, 5), (3, 9), (20, 21), (9, 4), (30, 30), (21, None)]
    rows = [make_fixture(n, *pair, league=n) for n, pair in enumerate(pairs)]
    rows.append(make_fixture(99, 4, 20, status_short="NS"))
    components_df = competitions.team_components(
        spark, write_input_file(tmp_path, "silver_fixtures", rows)
    )
    assert sorted(map(tuple, components_df.collect())) == [
        *((3, 3, 4, 2), (4, 3, 4, 1), (5, 3, 4, 1), (9, 3, 4, 2)),
        *((20, 20, 2, 1), (21, 20, 2, 1)),
    ]


def test_simulations_are_aggregated_within_tasks_regardless_of_batch_size(
    spark, monkeypatch
):
    results = [make_fixture(n, n, n + 1, goals=(1, 1)) for n in range(0, 8, 2)]
    results += [
        make_fixture(10, 10, 11),
        make_fixture(11, 12, 13),
        make_fixture(12, 12, 14),
    ]
    unplayed = [
        make_fixture(20, 0, 11, status_short="NS"),
        make_fixture(21, 0, 10, status_short="NS"),
    ]
    season_df = make_df(spark, "silver_fixtures", results + unplayed)
    baseline_df = project_seasons(season_df)
    assert "play#" not in get_query_plan(baseline_df)

    rows_by_team = {row["team_id"]: row for row in to_records(baseline_df)}
    assert (rows_by_team[3]["p_first"], rows_by_team[3]["p_last"]) == (0, 0)
    assert 1 / 3 < rows_by_team[13]["p_last"] == rows_by_team[14]["p_last"] < 1 / 2
    for column in ("p_first", "p_last"):
        assert sum(row[column] for row in rows_by_team.values()) == pytest.approx(
            1, abs=1e-9
        )
    monkeypatch.setattr(projection, "_DRAWS_PER_TASK", 5000)
    assert_same_rows(project_seasons(season_df), baseline_df)


def test_single_task_season_is_rated_without_shuffle_per_iteration(
    spark, limits, monkeypatch
):
    small_season = [make_fixture(n, n % 3, 3, goals=(n % 4, 1)) for n in range(5)]
    large_season = [
        make_fixture(n, n % 4, 4 + n % 3, goals=(n % 3, n % 2), league=8)
        for n in range(24)
    ]
    df = make_df(spark, "silver_fixtures", small_season + large_season)
    with monkeypatch.context() as patch:
        patch.setattr(solver, "pin_pass", None)
        single_task_ratings = fit_attack_and_defence(df).toArrow()
    limits(group_rows=30)
    assert_same_rows(fit_attack_and_defence(df), single_task_ratings)


def test_large_season_ratings_are_not_broadcast(spark, limits, monkeypatch):
    plans, original_pin_pass = [], solver.pin_pass

    def pin_pass_spy(state_df, **metrics):
        plans.append(get_query_plan(state_df))
        return original_pin_pass(state_df, **metrics)

    df = make_df(
        spark,
        "silver_fixtures",
        [make_fixture(n, n % 3, 3, (n % 4, 1)) for n in range(12)],
    )
    single_task_ratings = fit_season_strengths(df).toArrow()
    monkeypatch.setattr(solver, "pin_pass", pin_pass_spy)
    limits(group_rows=10)
    assert_same_rows(fit_season_strengths(df), single_task_ratings)
    broadcast_joins = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert len(plans) > 1 and not [line for line in broadcast_joins if "role#" in line]
