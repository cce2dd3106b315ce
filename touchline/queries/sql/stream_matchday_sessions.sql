-- uses: updates
WITH paused AS (
  SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at))
              OVER (PARTITION BY league, season ORDER BY fetched_at) > 3 * 3600e6 AS opens
  FROM updates WHERE status_short IN ('1H', 'HT', '2H', 'FT')
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY league, season ORDER BY fetched_at) AS burst
  FROM paused
)
SELECT league, season, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(*) AS updates,
       count(DISTINCT fixture_id) AS fixtures,
       count(DISTINCT fixture_id) FILTER (status_short = 'FT') AS finished_fixtures
FROM numbered GROUP BY league, season, burst
