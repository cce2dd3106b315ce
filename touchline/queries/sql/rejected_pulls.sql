-- uses: pulls
SELECT pull_id, league, season, dt, fetched_at, http_status, outcome, detail
FROM pulls WHERE outcome <> 'landed'
