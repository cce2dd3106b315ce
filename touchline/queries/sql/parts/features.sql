-- uses: finished, all_sides, form_after
WITH form AS (
  SELECT s.league, s.season, s.dt, s.fixture_id, s.is_home, s.fixture_ts_utc,
         f.* EXCLUDE (league, season, dt, n)
  FROM all_sides s JOIN form_after f USING (league, season, dt, team_id)
  WHERE f.n = s.n - 1
), home AS (
  SELECT league, season, dt, fixture_id, COLUMNS('^(fixture_ts_utc|l5_.*|streak_.*)$') AS 'home_\1',
         team_id AS home_home_team_id
  FROM form WHERE is_home
), away AS (
  SELECT league, season, dt, fixture_id, COLUMNS('^(fixture_ts_utc|l5_.*|streak_.*)$') AS 'away_\1',
         team_id AS away_away_team_id
  FROM form WHERE NOT is_home
)
SELECT f.league, f.season, f.dt, f.* EXCLUDE (league, season, dt),
       CASE WHEN goals_home - goals_away BETWEEN 1 AND 100 THEN '1'
            WHEN goals_home = goals_away THEN 'X'
            WHEN goals_home - goals_away BETWEEN -99 AND -1 THEN '2' END AS label_1x2,
       (goals_home + goals_away >= 3)::BIGINT AS label_ou25,
       h.* EXCLUDE (league, season, dt, fixture_id),
       a.* EXCLUDE (league, season, dt, fixture_id)
FROM finished f
LEFT JOIN home h ON h.league = f.league AND h.season = f.season AND h.dt = f.dt
                AND h.fixture_id IS NOT DISTINCT FROM f.fixture_id
LEFT JOIN away a ON a.league = f.league AND a.season = f.season AND a.dt = f.dt
                AND a.fixture_id IS NOT DISTINCT FROM f.fixture_id
