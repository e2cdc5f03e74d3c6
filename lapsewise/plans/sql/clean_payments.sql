-- uses: payment_rows
SELECT * REPLACE (title_case(payment_type) AS payment_type)
FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM payment_rows)
