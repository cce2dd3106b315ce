-- uses: current_silver, sides, form_after
WITH unplayed AS (
  SELECT league, season, dt, fixture_id, fixture_ts_utc, home_team_id, away_team_id
  FROM current_silver
  WHERE status_short = 'NS' AND COLUMNS('^fixture_id|^fixture_ts_utc|_team_id$') IS NOT NULL
), asked AS (
  SELECT DISTINCT u.league, u.season, u.dt, u.fixture_id, u.team_id,
         (SELECT count(*) FROM sides s
          WHERE s.league = u.league AND s.season = u.season AND s.team_id = u.team_id
            AND s.fixture_ts_utc < u.fixture_ts_utc) AS n
  FROM (SELECT *, unnest([home_team_id, away_team_id]) AS team_id FROM unplayed) u
), form AS (
  SELECT * FROM asked JOIN form_after USING (league, season, dt, team_id, n)
)
SELECT * EXCLUDE (dt) FROM unplayed
JOIN (SELECT league, season, fixture_id, COLUMNS('^(team_id|l5_.*|streak_.*)$') AS 'home_\1'
FROM form)
  USING (league, season, fixture_id, home_team_id)
JOIN (SELECT league, season, fixture_id, COLUMNS('^(team_id|l5_.*|streak_.*)$') AS 'away_\1'
FROM form)
  USING (league, season, fixture_id, away_team_id)
