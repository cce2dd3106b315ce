-- uses: current_silver
SELECT league, season, dt, count(*) AS row_count, count(DISTINCT fixture_id) AS unique_fixtures,
       count(goals_home) AS goals_home_count, avg(goals_home) AS goals_home_mean,
       stddev_samp(goals_home) AS goals_home_std, min(goals_home) AS goals_home_min,
       quantile_cont(goals_home, 0.25) AS goals_home_p25, median(goals_home) AS goals_home_p50,
       quantile_cont(goals_home, 0.75) AS goals_home_p75, max(goals_home) AS goals_home_max,
       count(goals_away) AS goals_away_count, avg(goals_away) AS goals_away_mean,
       stddev_samp(goals_away) AS goals_away_std, min(goals_away) AS goals_away_min,
       quantile_cont(goals_away, 0.25) AS goals_away_p25, median(goals_away) AS goals_away_p50,
       quantile_cont(goals_away, 0.75) AS goals_away_p75, max(goals_away) AS goals_away_max,
       round_even(1e4 * count_if(fixture_id IS NULL) / count(*), 0) / 100 AS null_pct_fixture_id,
       round_even(1e4 * count_if(fixture_ts_utc IS NULL) / count(*), 0) / 100
         AS null_pct_fixture_ts_utc,
       round_even(1e4 * count_if(league_season IS NULL) / count(*), 0) / 100
         AS null_pct_league_season,
       round_even(1e4 * count_if(home_team_id IS NULL) / count(*), 0) / 100
         AS null_pct_home_team_id,
       round_even(1e4 * count_if(away_team_id IS NULL) / count(*), 0) / 100
         AS null_pct_away_team_id,
       round_even(1e4 * count_if(goals_home IS NULL) / count(*), 0) / 100 AS null_pct_goals_home,
       round_even(1e4 * count_if(goals_away IS NULL) / count(*), 0) / 100 AS null_pct_goals_away,
       round_even(1e4 * count_if(status_short IS NULL) / count(*), 0) / 100 AS null_pct_status_short
FROM current_silver GROUP BY 1, 2, 3
