-- uses: current_silver
SELECT league, season, dt, * EXCLUDE (league, season, dt) REPLACE (
         nullif(fixture_date_utc, '') AS fixture_date_utc, nullif(league_name, '') AS league_name,
         nullif(home_team, '') AS home_team, nullif(away_team, '') AS away_team,
         nullif(status_short, '') AS status_short, nullif(status_long, '') AS status_long,
         nullif(venue_name, '') AS venue_name, nullif(venue_city, '') AS venue_city)
FROM current_silver
QUALIFY row_number() OVER (PARTITION BY league, season ORDER BY fixture_id NULLS LAST) <= 50
