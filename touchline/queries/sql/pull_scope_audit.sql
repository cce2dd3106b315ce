-- uses: pulls
WITH answers AS (
  SELECT pull_id, league, season, status,
         CASE WHEN json_type(answer) = 'ARRAY' THEN json_extract(answer, '$[*]')
              WHEN item_count IS NOT NULL THEN json_extract(answer, '$.response[*]') END AS items
  FROM pulls
), checked AS (
  SELECT pull_id,
         TRY_CAST(item ->> '$.league.id' AS DECIMAL(38, 15)) IS DISTINCT FROM league AS bad_league,
         TRY_CAST(item ->> '$.league.season' AS DECIMAL(38, 15)) IS DISTINCT FROM season
           AS bad_season,
         status IS NOT NULL AND (item ->> '$.fixture.status.short') IS DISTINCT FROM status
           AS bad_status
  FROM (SELECT * EXCLUDE (items), unnest(items) AS item FROM answers)
)
SELECT pull_id, league, season, count(bad_league) AS item_count,
       count(*) FILTER (bad_league) AS wrong_league,
       count(*) FILTER (bad_season) AS wrong_season,
       count(*) FILTER (bad_status) AS wrong_status,
       count(*) FILTER (NOT (bad_league OR bad_season OR bad_status)) AS in_scope
FROM (SELECT pull_id, league, season FROM answers WHERE items IS NOT NULL)
LEFT JOIN checked USING (pull_id)
GROUP BY ALL
