-- uses: match_sides
SELECT league, season, fixture_id, is_home, team_id, count(*) OVER recent AS played,
       avg(points) OVER recent AS points_avg, avg(gf) OVER recent AS gf_avg,
       avg(ga) OVER recent AS ga_avg,
       (epoch_us(fixture_ts_utc) - max(epoch_us(fixture_ts_utc)) OVER recent) / 3600e6
         AS rest_hours,
       (SELECT count(*) FROM match_sides b
        WHERE b.team_id = a.team_id
          AND epoch_us(a.fixture_ts_utc) - epoch_us(b.fixture_ts_utc) BETWEEN 1 AND 336 * 3600e6)
         AS matches_14d
FROM match_sides a
WINDOW recent AS (PARTITION BY team_id ORDER BY fixture_ts_utc, league, season, fixture_id
                  ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
