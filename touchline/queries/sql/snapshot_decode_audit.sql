-- uses: documents
SELECT object_key, league, season, dt, octet_length(body) AS size_bytes,
       try(decode(body)) IS NULL AS invalid_utf8, shape, len(items) AS item_count,
       len([item FOR item IN items IF json_type(item) <> 'OBJECT']) AS non_object_items
FROM documents
