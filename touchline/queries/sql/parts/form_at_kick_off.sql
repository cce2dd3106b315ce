-- uses: updates, states
WITH asked AS (
  SELECT league, season, fixture_id, fixture_ts_utc AS kick_off,
         unnest([true, false]) AS is_home, unnest([home_team_id, away_team_id]) AS team_id
  FROM states WHERE fixture_ts_utc IS NOT NULL AND home_team_id <> away_team_id
), reports AS (
  SELECT *, unnest([home_team_id, away_team_id]) AS team_id,
         unnest([goals_home, goals_away]) AS gf, unnest([goals_away, goals_home]) AS ga
  FROM updates
  WHERE status_short = 'FT' AND fixture_ts_utc IS NOT NULL AND goals_home + goals_away IS NOT NULL
    AND home_team_id IS DISTINCT FROM away_team_id
), known AS (
  SELECT a.league, a.season, a.fixture_id, a.team_id, gf, ga,
         row_number() OVER (PARTITION BY a.league, a.season, a.fixture_id, a.team_id
                            ORDER BY r.fixture_ts_utc DESC, r.fixture_id DESC) <= 5 AS recent
  FROM asked a JOIN reports r USING (league, season, team_id)
  WHERE r.fixture_id <> a.fixture_id AND r.received_at < a.kick_off
    AND NOT EXISTS (SELECT 1 FROM updates u
                    WHERE u.league = r.league AND u.season = r.season
                      AND u.fixture_id = r.fixture_id
                      AND u.received_at < a.kick_off
                      AND (u.fetched_at, u.update_id) > (r.fetched_at, r.update_id))
)
SELECT league, season, fixture_id, is_home, team_id, count(gf) AS known_results,
       sum(IF(recent, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END, 0))::BIGINT
         AS l5_points,
       sum(IF(recent, gf, 0))::BIGINT AS l5_gf_sum, sum(IF(recent, ga, 0))::BIGINT AS l5_ga_sum
FROM asked LEFT JOIN known USING (league, season, fixture_id, team_id)
GROUP BY ALL
