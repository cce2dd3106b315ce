-- uses: pulls
SELECT pull_id, league, season, dt, outcome, item_count, detail FROM pulls
