-- uses: updates, current_silver
SELECT update_id, league, season, fixture_id, u.goals_home, u.goals_away,
       s.goals_home AS stored_home, s.goals_away AS stored_away,
       sign(u.goals_home - u.goals_away) <> sign(s.goals_home - s.goals_away) AS outcome_flips,
       (u.goals_home + u.goals_away >= 3) <> (s.goals_home + s.goals_away >= 3) AS ou25_flips
FROM updates u JOIN current_silver s USING (league, season, fixture_id)
WHERE u.status_short = 'FT' AND s.status_short = 'FT' AND ou25_flips IS NOT NULL
  AND (u.goals_home <> s.goals_home OR u.goals_away <> s.goals_away)
