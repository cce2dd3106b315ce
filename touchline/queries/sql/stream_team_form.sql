-- uses: silver=polled_results, all_sides, form_after
SELECT league, season, team_id, n AS played, points,
       form_after.* EXCLUDE (league, season, dt, team_id, n)
FROM (SELECT league, season, team_id, count(*) AS n, sum(points)::BIGINT AS points
      FROM all_sides GROUP BY 1, 2, 3)
JOIN form_after USING (league, season, team_id, n)
