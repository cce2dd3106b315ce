-- uses: sides
SELECT * REPLACE (row_number() OVER (PARTITION BY league, season, team_id ORDER BY sides.n) AS n)
FROM sides
WHERE fixture_id IS NOT NULL AND fixture_ts_utc IS NOT NULL AND team_id <> opp_id
