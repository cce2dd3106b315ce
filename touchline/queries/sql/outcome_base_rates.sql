-- uses: matches
SELECT league, season, count(*) AS matches,
       avg((goals_home > goals_away)::INTEGER) AS home_rate,
       avg((goals_home = goals_away)::INTEGER) AS draw_rate,
       avg((goals_home < goals_away)::INTEGER) AS away_rate,
       avg((goals_home + goals_away >= 3)::INTEGER) AS ou25_rate,
       avg(goals_home) AS goals_home_avg, avg(goals_away) AS goals_away_avg
FROM matches GROUP BY CUBE (league, season) HAVING count(*) > 0
