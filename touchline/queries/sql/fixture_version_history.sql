-- uses: silver_days
WITH stretches AS (
  SELECT * EXCLUDE (previous_dt, day_number),
         day_number - row_number() OVER (
           PARTITION BY league, season, fixture_id, fixture_date_utc, league_id, league_name,
                        league_season, home_team_id, home_team, away_team_id, away_team,
                        status_short,
                        status_long, status_elapsed, goals_home, goals_away, score_ht_home,
                        score_ht_away, venue_name, venue_city, fixture_ts_utc
           ORDER BY dt) AS stretch
  FROM silver_fixtures JOIN silver_days USING (league, season, dt)
  WHERE fixture_id IS NOT NULL
), versions AS (
  SELECT min(dt) AS valid_from, last(next_dt ORDER BY dt) AS valid_to, * EXCLUDE (dt, next_dt)
  FROM stretches GROUP BY ALL
)
SELECT league, season,
       row_number() OVER (PARTITION BY league, season, fixture_id ORDER BY valid_from)
         AS version_number,
       * EXCLUDE (league, season, stretch)
FROM versions
