-- uses: states, form_at_kick_off
WITH results AS (
  SELECT league, season, fixture_id AS result_id, fixture_ts_utc AS played_at,
         unnest([home_team_id, away_team_id]) AS team_id,
         unnest([goals_home, goals_away]) AS gf, unnest([goals_away, goals_home]) AS ga
  FROM states
  WHERE status_short = 'FT' AND goals_home + goals_away IS NOT NULL
    AND home_team_id IS DISTINCT FROM away_team_id
), earlier AS (
  SELECT league, season, fixture_id, team_id, gf, ga,
         row_number() OVER (PARTITION BY league, season, fixture_id, team_id
                            ORDER BY played_at DESC, result_id DESC) <= 5 AS recent
  FROM form_at_kick_off
  JOIN states USING (league, season, fixture_id)
  JOIN results USING (league, season, team_id)
  WHERE played_at < fixture_ts_utc
), compared AS (
  SELECT league, season, fixture_id, team_id, known_results, l5_points, l5_gf_sum, l5_ga_sum,
         count(gf) AS results,
         sum(IF(recent, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END, 0)) AS points,
         sum(IF(recent, gf, 0)) AS gf_sum, sum(IF(recent, ga, 0)) AS ga_sum
  FROM form_at_kick_off LEFT JOIN earlier USING (league, season, fixture_id, team_id)
  GROUP BY ALL
)
SELECT league, season, count(*) AS sides,
       count(*) FILTER (known_results < results) AS awaiting_results,
       count(*) FILTER ((points, gf_sum, ga_sum) <> (l5_points, l5_gf_sum, l5_ga_sum)) AS differing,
       differing / sides AS differing_rate, avg(abs(points - l5_points)) AS mean_points_gap
FROM compared
GROUP BY league, season
