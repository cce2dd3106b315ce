-- uses: features, current_folders
SELECT * EXCLUDE (dt) FROM features SEMI JOIN current_folders USING (league, season, dt)
