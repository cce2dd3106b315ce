-- uses: silver
SELECT * FROM silver QUALIFY dt = max(dt) OVER (PARTITION BY league, season)
