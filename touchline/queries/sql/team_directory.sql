-- uses: current_silver
WITH seen AS (
  SELECT *, count(venue) OVER (PARTITION BY team_id, venue) AS uses
  FROM (SELECT league, fixture_ts_utc, unnest([home_team_id, away_team_id]) AS team_id,
               unnest([home_team, away_team]) AS name, unnest([venue_name, NULL]) AS venue
        FROM current_silver)
  WHERE team_id IS NOT NULL
)
SELECT team_id,
       first(name ORDER BY fixture_ts_utc DESC NULLS LAST, name) FILTER (name IS NOT NULL)
         AS team_name,
       count(DISTINCT lower(trim(name, ' '))) AS name_variants,
       first(venue ORDER BY uses DESC, venue) AS home_venue,
       count(*) AS appearances, count(DISTINCT league) AS leagues,
       min(fixture_ts_utc) AS first_seen, max(fixture_ts_utc) AS last_seen
FROM seen GROUP BY 1
