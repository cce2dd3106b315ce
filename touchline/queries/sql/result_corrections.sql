-- uses: updates
WITH polls AS (
  SELECT *, coalesce(status_short = 'FT' AND goals_home + goals_away IS NOT NULL, false) AS decided
  FROM updates WHERE fixture_id IS NOT NULL
), steps AS (
  SELECT *, lag(decided) OVER fixture AS was_decided,
         lag(goals_home) OVER fixture AS old_home, lag(goals_away) OVER fixture AS old_away
  FROM polls
  WINDOW fixture AS (PARTITION BY league, season, fixture_id ORDER BY fetched_at, update_id)
)
SELECT update_id, league, season, fixture_id, fetched_at,
       IF(decided, 'corrected', 'withdrawn') AS kind, status_short, old_home, old_away,
       IF(decided, goals_home, NULL) AS new_home, IF(decided, goals_away, NULL) AS new_away,
       (epoch_us(fetched_at) - epoch_us(fixture_ts_utc)) / 3600e6 AS hours_after_kick_off,
       NOT decided OR sign(goals_home - goals_away) <> sign(old_home - old_away)
                   OR (goals_home + goals_away > 2) <> (old_home + old_away > 2) AS label_changed
FROM steps
WHERE was_decided AND (NOT decided OR goals_home <> old_home OR goals_away <> old_away)
