-- uses: matches
SELECT league,
       CASE sign(score_ht_home - score_ht_away) WHEN 1 THEN '1' WHEN 0
         THEN 'X' ELSE '2' END AS halftime,
       count(*) AS matches, count(*) FILTER (goals_home > goals_away) AS ended_home,
       count(*) FILTER (goals_home = goals_away) AS ended_draw,
       count(*) FILTER (goals_home < goals_away) AS ended_away,
       avg((sign(score_ht_home - score_ht_away) = sign(goals_home - goals_away))::INTEGER)
         AS held_rate
FROM matches WHERE score_ht_home IS NOT NULL AND score_ht_away IS NOT NULL GROUP BY 1, 2
