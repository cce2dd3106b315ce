-- uses: updates
WITH live AS (
  SELECT league, season, fixture_id, min(fetched_at) AS live_at FROM updates
  WHERE fixture_id IS NOT NULL AND status_short IN ('1H', 'HT', '2H') GROUP BY ALL
)
SELECT league, season, fixture_id, live_at,
       min(fetched_at) FILTER (status_short IN ('FT', 'AET', 'PEN', 'ABD', 'AWD')
                               AND fetched_at BETWEEN live_at
                                 AND live_at + INTERVAL 4 HOUR) AS closed_at,
       closed_at IS NULL AS missing
FROM live JOIN updates USING (league, season, fixture_id) GROUP BY 1, 2, 3, 4
