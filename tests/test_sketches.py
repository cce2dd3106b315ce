"""Tests that compare approximate reports with exact aggregates."""

from bisect import bisect_left, bisect_right

import pytest

from tests.building import at, update
from tests.comparing import to_records, run_sql
from touchline.queries import quality


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, data_root, messy_dir) -> str:
    return messy_dir if request.param == "messy" else str(data_root / "sf0.01")


def about(count: int):
    return pytest.approx(count, rel=0.03, abs=1)


def is_quantile(value, sorted_values: list, quantile: float) -> bool:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = len(sorted_values) / 1000 + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_approx_quality_report_is_within_tolerance(spark, data_dir):
    sql = """SELECT season, count(*) AS n, count(DISTINCT fixture_id) AS fixtures,
                    list_unique(list(home_team_id) || list(away_team_id)) AS teams,
                    list(goals_home + goals_away) AS goals
             FROM silver_fixtures GROUP BY ROLLUP (season)"""
    expected_by_season = {
        row["season"]: row for row in run_sql(data_dir, sql).to_pylist()
    }
    for row in to_records(quality.approx_quality_report(spark, data_dir)):
        expected = expected_by_season.pop(row["season"])
        goals = sorted(total for total in expected["goals"] if total is not None)
        assert (row["row_count"], row["null_goal_rows"]) == (
            expected["n"],
            expected["n"] - len(goals),
        )
        assert (row["fixtures"], row["teams"]) == (
            about(expected["fixtures"]),
            about(expected["teams"]),
        )
        assert all(
            is_quantile(row[f"goals_p{p}"], goals, p / 100) for p in (25, 50, 75)
        )
    assert not expected_by_season


def test_approx_delay_quantiles_are_within_tolerance(spark, data_dir):
    sql = """-- uses: updates
             SELECT league,
                    list_sort(list((epoch_us(received_at) - epoch_us(fetched_at)) / 1e6)) AS d
             FROM updates GROUP BY ROLLUP (league)"""
    delays_by_league = {
        row["league"]: row["d"] for row in run_sql(data_dir, sql).to_pylist()
    }
    for row in to_records(quality.approx_delay_quantiles(spark, data_dir)):
        delays = delays_by_league.pop(row["league"])
        assert (row["updates"], row["max_delay"]) == (len(delays), delays[-1])
        assert row["over_a_day"] == sum(delay > 86400 for delay in delays)
        assert all(
            is_quantile(row[f"delay_p{p}"], delays, p / 100) for p in (50, 90, 99)
        )
    assert not delays_by_league


def test_approx_update_coverage_is_within_tolerance(spark, data_dir):
    sql = """SELECT DISTINCT league, strftime(fetched_at, '%Y-%m') AS month,
                    count(DISTINCT fixture_id) OVER (PARTITION BY league, month) AS within,
                    count(DISTINCT fixture_id) OVER (PARTITION BY league ORDER BY month) AS so_far,
                    max(fetched_at) OVER (PARTITION BY league, month) AS newest
             FROM fixture_updates WHERE fixture_id IS NOT NULL ORDER BY 1, 2"""
    actual = to_records(
        quality.approx_update_coverage(spark, data_dir).orderBy("league", "fetch_month")
    )
    assert [tuple(row.values()) for row in actual] == [
        (
            row["league"],
            row["month"],
            about(row["within"]),
            about(row["so_far"]),
            row["newest"],
        )
        for row in run_sql(data_dir, sql).to_pylist()
    ]
