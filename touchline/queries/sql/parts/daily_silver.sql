-- uses: typed_items
SELECT * EXCLUDE (object_key, item_pos, has_fraction), object_key AS source_key
FROM typed_items
WHERE regexp_full_match(dt, '\d{4}-\d\d-\d\d')
QUALIFY row_number() OVER (PARTITION BY league, season, dt, fixture_id
                           ORDER BY object_key DESC, item_pos DESC) = 1
