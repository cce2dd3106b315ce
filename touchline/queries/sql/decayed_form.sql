-- uses: match_sides
SELECT a.league, a.season, a.fixture_id, a.is_home, a.team_id, count(b.n) AS played,
       sum(b.points * pow(0.8, a.n - b.n - 1)) / sum(pow(0.8, a.n - b.n - 1)) AS points_avg,
       sum(b.gf * pow(0.8, a.n - b.n - 1)) / sum(pow(0.8, a.n - b.n - 1)) AS gf_avg,
       sum(b.ga * pow(0.8, a.n - b.n - 1)) / sum(pow(0.8, a.n - b.n - 1)) AS ga_avg
FROM match_sides a
LEFT JOIN match_sides b
  ON b.league = a.league AND b.season = a.season AND b.team_id = a.team_id AND b.n < a.n
GROUP BY ALL
