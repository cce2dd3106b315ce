-- uses: match_sides
WITH form AS (
  SELECT *, sum(points) OVER (PARTITION BY league, season, team_id ORDER BY n
                              ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS recent
  FROM match_sides QUALIFY n > 5
), gaps AS (
  SELECT season, h.gf, h.ga, h.recent - a.recent AS gap
  FROM form h JOIN form a USING (league, season, fixture_id) WHERE h.is_home AND NOT a.is_home
)
SELECT season,
       CASE WHEN gap <= -7 THEN -2 WHEN gap <= -3 THEN -1 WHEN gap <= 2 THEN 0
            WHEN gap <= 6 THEN 1 ELSE 2 END AS gap_bucket,
       count(*) AS matches, avg((gf > ga)::INTEGER) AS home_rate,
       avg((gf = ga)::INTEGER) AS draw_rate,
       avg((gf < ga)::INTEGER) AS away_rate, avg((gf + ga >= 3)::INTEGER) AS ou25_rate
FROM gaps GROUP BY 1, 2
