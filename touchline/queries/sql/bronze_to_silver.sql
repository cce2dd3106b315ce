-- uses: bronze_silver
SELECT * FROM bronze_silver
