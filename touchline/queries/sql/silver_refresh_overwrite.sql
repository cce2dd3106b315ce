-- uses: bronze_silver
WITH due AS (
  SELECT * FROM bronze_silver b
  WHERE NOT EXISTS (SELECT 1 FROM silver_fixtures s
                    WHERE s.league = b.league AND s.season = b.season AND s.dt > b.dt)
), afterwards AS (
  SELECT *, 'kept' AS action FROM silver_fixtures ANTI JOIN due USING (league, season, dt)
  UNION ALL BY NAME
  SELECT *, 'replaced' AS action FROM due SEMI JOIN silver_fixtures USING (league, season, dt)
  UNION ALL BY NAME
  SELECT *, 'added' AS action FROM due ANTI JOIN silver_fixtures USING (league, season, dt)
)
SELECT league, season, dt, action, count(*) AS row_count,
       count(*) FILTER (status_short = 'FT') AS finished_rows,
       (coalesce(sum(goals_home), 0) + coalesce(sum(goals_away), 0))::BIGINT AS goal_sum
FROM afterwards GROUP BY ALL
