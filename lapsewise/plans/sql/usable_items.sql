-- uses: clean_order_items
SELECT * FROM clean_order_items WHERE COLUMNS(*) IS NOT NULL
