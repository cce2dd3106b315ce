SELECT league, season, dt, lag(dt) OVER days AS previous_dt, lead(dt) OVER days AS next_dt,
       row_number() OVER days AS day_number
FROM (SELECT DISTINCT league, season, dt FROM silver_fixtures)
WINDOW days AS (PARTITION BY league, season ORDER BY dt)
