WITH folders AS (
  SELECT league, season, dt, count(*) AS row_count,
         count(goals_home + goals_away) FILTER (status_short = 'FT') AS finished_rows,
         avg((goals_home > goals_away)::INTEGER) FILTER (status_short = 'FT') AS home_rate,
         avg((goals_home + goals_away >= 3)::INTEGER) FILTER (status_short = 'FT') AS ou25_rate
  FROM silver_fixtures GROUP BY ALL
)
SELECT *, lag(dt) OVER days AS previous_dt,
       finished_rows - lag(finished_rows) OVER days AS finished_change,
       lag(ou25_rate) OVER days AS previous_ou25_rate,
       row_count < lag(row_count, 1, 0) OVER days
         OR finished_rows < lag(finished_rows, 1, 0) OVER days AS shrank
FROM folders WINDOW days AS (PARTITION BY league, season ORDER BY dt)
