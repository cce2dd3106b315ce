-- uses: match_sides
WITH members AS (
  SELECT *, n - row_number() OVER (PARTITION BY league, season, team_id, kind ORDER BY n) AS stretch
  FROM (SELECT *, unnest(['win', 'unbeaten']) AS kind
        FROM (SELECT *, max(n) OVER (PARTITION BY league, season, team_id) AS last_n
        FROM match_sides))
  WHERE win_int = 1 OR (win_int = 0 AND kind = 'unbeaten')
)
SELECT league, season, team_id, kind, row_number() OVER (runs ORDER BY stretch) AS run_number,
       count(*) AS run_length, arg_min(fixture_id, n) AS first_fixture_id,
       arg_max(fixture_id, n) AS last_fixture_id, min(fixture_ts_utc) AS started_at,
       max(fixture_ts_utc) AS ended_at, bool_or(n = last_n) AS ongoing,
       count(*) = max(count(*)) OVER runs AS is_longest
FROM members GROUP BY league, season, team_id, kind, stretch
WINDOW runs AS (PARTITION BY league, season, team_id, kind)
