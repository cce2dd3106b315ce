-- uses: typed_items
SELECT * EXCLUDE (has_fraction) FROM typed_items
