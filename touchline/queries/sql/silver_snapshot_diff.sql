-- uses: silver_days
WITH cells AS (
  SELECT s.league, s.season, s.fixture_id, d.previous_dt AS old_dt, d.dt AS new_dt,
         s.dt = d.dt AS is_new, s.status_short,
         unnest(json_keys(to_json(s))) AS name,
         unnest(json_extract(to_json(s), '$.*'))::VARCHAR AS value
  FROM silver_fixtures s JOIN silver_days d USING (league, season)
  WHERE d.next_dt IS NULL AND d.previous_dt IS NOT NULL AND s.dt >= d.previous_dt
    AND s.fixture_id IS NOT NULL
), compared AS (
  SELECT league, season, fixture_id, old_dt, new_dt, name, min(value) <> max(value) AS differs,
         CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'changed'
              ELSE 'removed' END AS change_type,
         count(*) FILTER (NOT is_new AND status_short = 'FT') > 0 AS was_final
  FROM cells WHERE name <> 'dt' GROUP BY ALL
)
SELECT league, season, fixture_id, old_dt, new_dt, change_type,
       coalesce(list(name ORDER BY name) FILTER (differs), []) AS changed_columns,
       bool_or(was_final AND differs AND name IN ('status_short', 'goals_home', 'goals_away'))
         AS result_revised
FROM compared GROUP BY ALL
HAVING change_type <> 'changed' OR bool_or(differs)
