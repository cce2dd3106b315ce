-- uses: elements
WITH RECURSIVE members AS (
  SELECT object_key, dt, NULL::VARCHAR AS field_path, item AS value FROM elements
  UNION ALL
  SELECT object_key, dt, concat_ws('.', field_path, unnest(json_keys(value))),
         unnest(json_extract(value, '$.*'))
  FROM members WHERE json_type(value) = 'OBJECT'
)
SELECT field_path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL')
              THEN lower(json_type(value))
            ELSE 'number' END AS json_type,
       count(*) AS occurrences, count(DISTINCT object_key) AS object_count,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM members WHERE field_path IS NOT NULL GROUP BY 1, 2
