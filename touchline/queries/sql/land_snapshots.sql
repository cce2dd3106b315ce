-- uses: landed
SELECT object_key, league, season, dt, 'fixtures' AS endpoint, status,
       fetched_at AS fetched_at_utc, item_count
FROM landed
