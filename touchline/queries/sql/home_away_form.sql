-- uses: match_sides
SELECT league, season, fixture_id, is_home, team_id, count(*) OVER recent AS played,
       avg(points) OVER recent AS points_avg, avg(gf) OVER recent AS gf_avg,
       avg(ga) OVER recent AS ga_avg
FROM match_sides
WINDOW recent AS (PARTITION BY league, season, team_id, is_home ORDER BY fixture_ts_utc, fixture_id
                  ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
