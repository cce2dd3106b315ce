-- uses: daily_silver, latest_bronze
SELECT * EXCLUDE (source_key) FROM daily_silver SEMI JOIN latest_bronze USING (league, season, dt)
