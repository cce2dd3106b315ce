-- uses: season_objects
WITH dated AS (
  SELECT *, [s[4:] FOR s IN segments[:-2] IF regexp_full_match(s, 'dt=\d{4}-\d\d-\d\d')][1] AS day
  FROM season_objects WHERE layer = 'bronze'
)
SELECT league, season, latest_dt, count(DISTINCT day) AS day_count,
       count(*) FILTER (day = latest_dt) AS latest_objects,
       sum(IF(day = latest_dt, size_bytes, 0))::BIGINT AS latest_bytes,
       count(*) FILTER (day IS NULL) AS undated_objects
FROM (SELECT *, max(day) OVER (PARTITION BY league, season) AS latest_dt FROM dated)
GROUP BY ALL
