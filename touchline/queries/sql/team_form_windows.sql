-- uses: sides
SELECT a.league, a.season, a.fixture_id, a.is_home, a.team_id, window_size, count(b.n) AS played,
       count(*) FILTER (b.win_int = 1) AS wins, count(*) FILTER (b.win_int = 0) AS draws,
       count(*) FILTER (b.win_int = -1) AS losses, coalesce(sum(b.points), 0)::BIGINT AS points,
       sum(b.gf)::BIGINT AS gf_sum, sum(b.ga)::BIGINT AS ga_sum,
       avg(b.gf) AS gf_avg, avg(b.ga) AS ga_avg, avg(b.points) AS points_avg,
       avg((b.win_int = 1)::INTEGER) AS win_rate
FROM (SELECT *, unnest([3, 5, 10]) AS window_size FROM sides) a
LEFT JOIN sides b ON b.league = a.league AND b.season = a.season AND b.team_id = a.team_id
                 AND b.n BETWEEN a.n - window_size AND a.n - 1
GROUP BY ALL
