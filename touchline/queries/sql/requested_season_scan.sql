-- uses: current_folders
SELECT league, season, dt, * EXCLUDE (league, season, dt)
FROM silver_fixtures
SEMI JOIN (SELECT league, season, coalesce(nullif(t.dt, ''), c.dt) AS dt
           FROM season_tasks t JOIN current_folders c USING (league, season)) USING (league,
           season, dt)
