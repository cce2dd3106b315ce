-- uses: pulls
SELECT *, format('bronze/fixtures/league={}/season={}/dt={}/fixtures_snapshot_{}.json',
                 league, season, dt, strftime(fetched_at, '%Y%m%dT%H%M%S')) AS object_key
FROM pulls
WHERE outcome = 'landed'
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY fetched_at DESC, pull_id DESC) = 1
