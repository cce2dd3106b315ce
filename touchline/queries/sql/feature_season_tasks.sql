-- uses: current_silver
WITH seasons AS (
  SELECT league, season, dt AS silver_dt, count(*) FILTER (status_short = 'FT') AS finals,
         count(*) FILTER (status_short = 'FT' AND goals_home + goals_away IS NULL) AS unscored
  FROM current_silver GROUP BY ALL
)
SELECT task_id, league, season, silver_dt, strftime(requested_at, '%Y-%m-%d') AS run_dt,
       CASE WHEN silver_dt IS NULL THEN 'no_silver' WHEN unscored > 0 THEN 'failed'
            ELSE 'written' END AS outcome,
       IF(outcome = 'written', finals, 0) AS rows_stored
FROM season_tasks LEFT JOIN seasons USING (league, season)
