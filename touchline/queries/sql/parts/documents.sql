-- uses: snapshots
WITH cleaned AS (
  SELECT *, regexp_replace(decode(body, 'ignore'), '^\x{FEFF}', '') AS text FROM snapshots
), parsed AS (
  SELECT * EXCLUDE (text), IF(json_valid(text), text, NULL)::JSON AS document FROM cleaned
), unwrapped AS (
  SELECT *, json_type(document, '$.data') IS NOT NULL AS wrapped,
         IF(wrapped, document -> '$.data', document) AS payload
  FROM parsed
)
SELECT object_key, league, season, dt, body,
       CASE WHEN document IS NULL THEN 'unparsable'
            WHEN json_type(payload, '$.response') = 'ARRAY'
              THEN IF(wrapped, 'data_response', 'response')
            WHEN json_type(payload) = 'ARRAY' THEN IF(wrapped, 'data_list', 'list')
            ELSE 'other' END AS shape,
       CASE WHEN shape LIKE '%response' THEN json_extract(payload, '$.response[*]')
            WHEN shape LIKE '%list' THEN json_extract(payload, '$[*]')
            ELSE [] END AS items
FROM unwrapped
