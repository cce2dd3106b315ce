-- uses: states
SELECT *, '' AS dt FROM states WHERE fixture_ts_utc IS NOT NULL AND home_team_id <> away_team_id
