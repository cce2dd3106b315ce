-- uses: documents, elements, item_values
SELECT object_key, NULL::INTEGER AS item_pos, league, season, dt,
       IF(octet_length(body) = 0, 'empty_body', 'unparsable_body') AS fault,
       []::VARCHAR[] AS fractional_fields
FROM documents WHERE shape = 'unparsable'
UNION ALL
SELECT object_key, item_pos, league, season, dt, 'non_object_item', []
FROM elements WHERE json_type(item) <> 'OBJECT'
UNION ALL
SELECT object_key, item_pos, league, season, dt, 'fractional_integer',
       list(column_name ORDER BY column_name)
FROM item_values JOIN snapshots USING (object_key, league, season)
WHERE fractional GROUP BY ALL
