-- uses: all_sides
SELECT a.league, a.season, a.dt, a.team_id, a.n,
       avg(b.gf) FILTER (b.n > a.n - 5) AS l5_gf_avg,
       avg(b.ga) FILTER (b.n > a.n - 5) AS l5_ga_avg,
       avg(b.points) FILTER (b.n > a.n - 5) AS l5_points_avg,
       avg((b.win_int = 1)::INTEGER) FILTER (b.n > a.n - 5) AS l5_win_rate,
       count(*) FILTER (b.n > a.n - 5 AND b.win_int = 1)::DOUBLE AS l5_wins,
       count(*) FILTER (b.n > a.n - 5 AND b.win_int = 0)::DOUBLE AS l5_draws,
       count(*) FILTER (b.n > a.n - 5 AND b.win_int = -1)::DOUBLE AS l5_losses,
       sum(b.gf) FILTER (b.n > a.n - 5)::DOUBLE AS l5_gf_sum,
       sum(b.ga) FILTER (b.n > a.n - 5)::DOUBLE AS l5_ga_sum,
       IF(a.win_int = 1, a.n - max(IF(b.win_int = 1, 0, b.n)) + 1, 0) AS streak_wins,
       IF(a.win_int >= 0, a.n - max(IF(b.win_int >= 0, 0, b.n)) + 1, 0) AS streak_unbeaten
FROM all_sides a JOIN all_sides b USING (league, season, dt, team_id)
WHERE b.n <= a.n
GROUP BY a.league, a.season, a.dt, a.team_id, a.n, a.win_int
UNION ALL
SELECT DISTINCT league, season, dt, unnest([home_team_id, away_team_id]), 0,
       NULL, NULL, NULL, NULL, 0, 0, 0, NULL, NULL, 0, 0
FROM silver
