WITH filled AS (
  SELECT 'silver_fixtures' AS table_name, count(*) AS row_count, count(COLUMNS(*))
  FROM silver_fixtures
  UNION ALL BY NAME
  SELECT 'staged_fixtures' AS table_name, count(*) AS row_count, count(COLUMNS(*))
  FROM staged_fixtures
  UNION ALL BY NAME
  SELECT 'fixture_updates' AS table_name, count(*) AS row_count, count(COLUMNS(*))
  FROM fixture_updates
)
SELECT table_name, column_name, value_count IS NOT NULL AS present, row_count,
       row_count - value_count AS null_count,
       round_even(1e4 * null_count / nullif(row_count, 0), 0) / 100 AS null_pct
FROM filled UNPIVOT INCLUDE NULLS (value_count FOR column_name IN (
  fixture_id, fixture_ts_utc, league_season, home_team_id, away_team_id, goals_home, goals_away,
  status_short))
