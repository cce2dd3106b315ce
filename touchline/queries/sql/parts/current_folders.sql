-- uses: current_silver
SELECT DISTINCT league, season, dt FROM current_silver
