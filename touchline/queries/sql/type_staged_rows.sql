-- uses: item_texts=staged_items, typed_items
SELECT * FROM typed_items
