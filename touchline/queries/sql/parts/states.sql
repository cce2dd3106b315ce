-- uses: updates
SELECT * FROM updates
WHERE fixture_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY league, season, fixture_id
                           ORDER BY fetched_at DESC, update_id DESC) = 1
