-- uses: latest_bronze, documents, elements, typed_items
WITH asked AS (
  SELECT task_id, league, season, coalesce(nullif(t.dt, ''), b.dt) AS dt
  FROM season_tasks t LEFT JOIN latest_bronze b USING (league, season)
), objects AS (
  SELECT league, season, dt, count(*) AS objects, bool_or(shape = 'unparsable') AS bad_body
  FROM documents GROUP BY ALL
), strays AS (
  SELECT league, season, dt, bool_or(json_type(item) <> 'OBJECT') AS bad_item
  FROM elements GROUP BY ALL
), fixtures AS (
  SELECT league, season, dt, bool_or(has_fraction) AS bad_number,
         count(DISTINCT [fixture_id]) AS ids
  FROM typed_items GROUP BY ALL
)
SELECT task_id, league, season, dt AS source_dt, coalesce(objects, 0) AS object_count,
       CASE WHEN object_count = 0 THEN 'no_bronze'
            WHEN bad_body OR bad_item OR bad_number THEN 'failed'
            WHEN ids IS NULL THEN 'no_items'
            ELSE 'written' END AS outcome,
       IF(outcome = 'written', ids, 0) AS rows_written
FROM asked
LEFT JOIN objects USING (league, season, dt)
LEFT JOIN strays USING (league, season, dt)
LEFT JOIN fixtures USING (league, season, dt)
