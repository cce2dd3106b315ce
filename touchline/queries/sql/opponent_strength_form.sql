-- uses: match_sides
WITH own AS (
  SELECT *, avg(points) OVER (PARTITION BY league, season, team_id ORDER BY n
                              ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form
  FROM match_sides
)
SELECT league, season, fixture_id, a.is_home, a.team_id, a.form AS own_form,
       b.form AS opponent_form,
       avg(b.form) OVER recent AS faced_form, count(b.form) OVER recent AS faced_count
FROM own a JOIN own b USING (league, season, fixture_id)
WHERE a.is_home <> b.is_home
WINDOW recent AS (PARTITION BY league, season, a.team_id ORDER BY a.n
                  ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
