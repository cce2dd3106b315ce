-- uses: silver
SELECT * FROM silver
WHERE status_short = 'FT' AND goals_home IS NOT NULL AND goals_away IS NOT NULL
