-- uses: season_objects
WITH dated AS (
  SELECT *, [s[4:] FOR s IN segments IF starts_with(s, 'dt=')][1] AS dt,
         IF(len(segments) = 2 AND starts_with(segments[1], 'dt='), segments[2], '') AS file,
         IF(layer = 'silver', 'fixtures', 'features') AS stem
  FROM season_objects WHERE layer <> 'bronze'
)
SELECT layer, league, season, latest_dt, count(DISTINCT dt) AS dt_count,
       bool_or(dt = latest_dt AND file = stem || '.parquet') AS has_data,
       bool_or(dt = latest_dt AND file = stem || '_sample.csv') AS has_sample,
       bool_or(dt = latest_dt AND file = 'checks.json') AS has_checks,
       max(dt) FILTER (file = stem || '.parquet') AS readable_dt
FROM (SELECT *, max(dt) OVER (PARTITION BY layer, league, season) AS latest_dt FROM dated)
WHERE dt IS NOT NULL
GROUP BY ALL
