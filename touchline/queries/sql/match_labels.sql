-- uses: current_silver
SELECT league, season, fixture_id,
       goals_home - goals_away AS goal_diff, goals_home + goals_away AS total_goals,
       CASE WHEN goal_diff BETWEEN 1 AND 100 THEN '1' WHEN goal_diff = 0 THEN 'X'
            WHEN goal_diff BETWEEN -99 AND -1 THEN '2' END AS label_1x2,
       (total_goals >= 3)::BIGINT AS label_ou25
FROM current_silver WHERE status_short = 'FT'
