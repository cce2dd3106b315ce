-- uses: season_objects
WITH used AS (
  SELECT *, segments[1][4:] AS dt, max(dt) OVER (PARTITION BY layer, league, season) AS newest
  FROM season_objects
  WHERE len(segments) = 2 AND regexp_full_match(segments[1], 'dt=\d{4}-\d\d-\d\d')
    AND CASE layer WHEN 'bronze' THEN ends_with(segments[2], '.json')
                   WHEN 'silver' THEN segments[2] = 'fixtures.parquet'
                   ELSE segments[2] = 'features.parquet' END
)
SELECT league, season,
       max(dt) FILTER (layer = 'bronze') AS bronze_dt,
       max(dt) FILTER (layer = 'silver') AS silver_dt,
       max(dt) FILTER (layer = 'features') AS features_dt,
       CASE WHEN bronze_dt IS NOT NULL AND (silver_dt IS NULL OR silver_dt < bronze_dt)
         THEN 'silver'
            WHEN silver_dt IS NOT NULL AND (features_dt IS NULL OR features_dt < silver_dt)
              THEN 'features'
            WHEN bronze_dt IS NULL THEN 'land'
            ELSE 'none' END AS next_job,
       sum(IF(dt < newest, size_bytes, 0))::BIGINT AS superseded_bytes
FROM used GROUP BY 1, 2
