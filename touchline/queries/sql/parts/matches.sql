-- uses: finished, current_folders
SELECT * FROM finished SEMI JOIN current_folders USING (league, season, dt)
WHERE fixture_id IS NOT NULL AND fixture_ts_utc IS NOT NULL AND home_team_id <> away_team_id
