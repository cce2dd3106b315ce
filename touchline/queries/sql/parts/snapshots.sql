SELECT * FROM bronze_snapshots
