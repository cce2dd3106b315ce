-- uses: documents
SELECT object_key, (generate_subscripts(items, 1) - 1)::INTEGER AS item_pos, league, season, dt,
       unnest(items) AS item
FROM documents
