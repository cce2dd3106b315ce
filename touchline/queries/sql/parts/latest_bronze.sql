-- uses: snapshots
SELECT league, season, max(dt) AS dt FROM snapshots
WHERE regexp_full_match(dt, '\d{4}-\d\d-\d\d') GROUP BY ALL
