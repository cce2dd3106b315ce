-- uses: match_sides
WITH days AS (
  SELECT DISTINCT league, season, fixture_ts_utc::DATE AS day FROM match_sides
), mornings AS (
  SELECT league, season, day, team_id, count(*) FILTER (fixture_ts_utc::DATE < day) AS played,
         sum(IF(fixture_ts_utc::DATE < day, points, 0))::BIGINT AS points
  FROM days JOIN match_sides USING (league, season) GROUP BY ALL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY league, season, day ORDER BY points DESC) AS table_position,
         max(points) OVER (PARTITION BY league, season, day) - points AS points_behind
  FROM mornings
)
SELECT league, season, fixture_id, is_home, team_id, played, ranked.points, table_position,
       points_behind
FROM (SELECT *, fixture_ts_utc::DATE AS day FROM match_sides)
JOIN ranked USING (league, season, team_id, day)
