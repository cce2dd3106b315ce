-- uses: current_silver
SELECT season, league_season, status_short, count(*) AS row_count,
       (row_number() OVER (PARTITION BY season
                           ORDER BY count(*) DESC, league_season, status_short))::INTEGER AS place
FROM current_silver WHERE league_season IS NOT NULL AND status_short IS NOT NULL
GROUP BY 1, 2, 3 QUALIFY place <= 10
