-- uses: all_sides, current_folders
SELECT * FROM all_sides SEMI JOIN current_folders USING (league, season, dt)
