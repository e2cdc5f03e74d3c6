-- uses: clean_orders
SELECT * FROM clean_orders WHERE COLUMNS(*) IS NOT NULL
