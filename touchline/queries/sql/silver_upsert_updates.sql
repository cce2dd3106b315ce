-- uses: current_silver, current_folders, states
WITH target AS (
  SELECT league, season, fixture_id, venue_name,
         struct_pack(fixture_ts_utc, home_team_id, away_team_id, status_short, status_elapsed,
                     goals_home, goals_away) AS stored
  FROM current_silver WHERE fixture_id IS NOT NULL
), news AS (
  SELECT league, season, fixture_id,
         struct_pack(fixture_ts_utc, home_team_id, away_team_id, status_short, status_elapsed,
                     goals_home, goals_away) AS polled
  FROM states LEFT JOIN current_folders USING (league, season)
  WHERE dt IS NULL OR strftime(fetched_at, '%Y-%m-%d') > dt
)
SELECT league, season, fixture_id, unnest(coalesce(polled, stored)), venue_name,
       CASE WHEN stored IS NULL THEN 'inserted'
            WHEN polled IS NOT NULL AND polled IS DISTINCT FROM stored THEN 'updated'
            ELSE 'unchanged' END AS action
FROM target FULL JOIN news USING (league, season, fixture_id)
