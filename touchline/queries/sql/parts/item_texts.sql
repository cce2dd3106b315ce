-- uses: elements
SELECT object_key, item_pos, league, season, dt,
       item ->> '$.fixture.id' AS fixture_id,
       item ->> '$.fixture.date' AS fixture_date_utc,
       item ->> '$.league.id' AS league_id,
       item ->> '$.league.name' AS league_name,
       item ->> '$.league.season' AS league_season,
       item ->> '$.teams.home.id' AS home_team_id,
       item ->> '$.teams.home.name' AS home_team,
       item ->> '$.teams.away.id' AS away_team_id,
       item ->> '$.teams.away.name' AS away_team,
       item ->> '$.fixture.status.short' AS status_short,
       item ->> '$.fixture.status.long' AS status_long,
       item ->> '$.fixture.status.elapsed' AS status_elapsed,
       item ->> '$.goals.home' AS goals_home,
       item ->> '$.goals.away' AS goals_away,
       item ->> '$.score.halftime.home' AS score_ht_home,
       item ->> '$.score.halftime.away' AS score_ht_away,
       item ->> '$.fixture.venue.name' AS venue_name,
       item ->> '$.fixture.venue.city' AS venue_city
FROM elements
WHERE json_type(item) = 'OBJECT'
