-- uses: clean_payments
SELECT * FROM clean_payments WHERE COLUMNS(*) IS NOT NULL
