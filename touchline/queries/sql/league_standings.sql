-- uses: match_sides
SELECT league, season, team_id,
       rank() OVER (PARTITION BY league, season
                    ORDER BY sum(s.points) DESC, sum(s.gf - s.ga) DESC,
                    sum(s.gf) DESC) AS table_position,
       count(*) AS played, count(*) FILTER (win_int = 1) AS wins,
       count(*) FILTER (win_int = 0) AS draws,
       count(*) FILTER (win_int = -1) AS losses, sum(s.gf)::BIGINT AS gf, sum(s.ga)::BIGINT AS ga,
       sum(s.gf - s.ga)::BIGINT AS goal_diff, sum(s.points)::BIGINT AS points,
       right(string_agg('LDW'[win_int + 2], '' ORDER BY n), 5) AS last_five
FROM match_sides s GROUP BY 1, 2, 3
