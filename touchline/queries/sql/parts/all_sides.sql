-- uses: finished
SELECT *,
       sign(gf - ga)::INTEGER AS win_int,
       CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points,
       row_number() OVER (PARTITION BY league, season, dt, team_id
                          ORDER BY fixture_ts_utc NULLS LAST, is_home DESC,
                          fixture_id NULLS LAST) AS n
FROM (SELECT league, season, dt, fixture_id, fixture_ts_utc, true AS is_home,
             home_team_id AS team_id, away_team_id AS opp_id, goals_home AS gf, goals_away AS ga
      FROM finished
      UNION ALL
      SELECT league, season, dt, fixture_id, fixture_ts_utc, false,
             away_team_id, home_team_id, goals_away, goals_home
      FROM finished)
WHERE team_id IS NOT NULL
