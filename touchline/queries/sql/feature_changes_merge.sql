-- uses: features, silver_days
WITH packed AS (
  SELECT league, season, dt, fixture_id, row(*COLUMNS(* EXCLUDE (dt))) AS whole,
         row(*COLUMNS('^label_')) AS labels, row(*COLUMNS('_l5_|_streak_')) AS form
  FROM features WHERE fixture_id IS NOT NULL
), newest AS (
  SELECT * FROM silver_days WHERE next_dt IS NULL
), earlier AS (
  SELECT packed.* FROM packed JOIN newest USING (league, season) WHERE packed.dt = previous_dt
), later AS (
  SELECT * FROM packed SEMI JOIN newest USING (league, season, dt)
)
SELECT league, season, fixture_id,
       CASE WHEN e.dt IS NULL THEN 'insert' WHEN l.dt IS NULL
         THEN 'delete' ELSE 'update' END AS action,
       action = 'update' AND e.labels IS DISTINCT FROM l.labels AS label_changed,
       action = 'update' AND e.form IS DISTINCT FROM l.form AS form_changed
FROM earlier e FULL JOIN later l USING (league, season, fixture_id)
WHERE e.whole IS DISTINCT FROM l.whole
