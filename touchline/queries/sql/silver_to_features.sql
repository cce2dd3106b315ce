-- uses: current_features
SELECT * FROM current_features
