-- uses: item_texts=staged_items, item_values
SELECT league, season, column_name,
       count(*) FILTER (text IS NULL) AS null_values,
       count(whole) + count(instant) AS typed_values,
       count(*) FILTER (fractional) AS fractional_values,
       count(*) - null_values - typed_values - fractional_values AS unreadable_values,
       min(text) FILTER (whole IS NULL AND instant IS NULL) AS example
FROM item_values GROUP BY 1, 2, 3
