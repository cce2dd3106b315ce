-- uses: daily_silver
SELECT * EXCLUDE (source_key) FROM daily_silver
