-- uses: clean_customers
SELECT * FROM clean_customers WHERE COLUMNS(*) IS NOT NULL
