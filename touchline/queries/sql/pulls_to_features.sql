-- uses: snapshots=landed_snapshots, silver=bronze_silver, current_features
SELECT * FROM current_features
