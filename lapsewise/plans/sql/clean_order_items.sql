-- uses: item_rows
SELECT * REPLACE (parse_time(shipping_limit_date) AS shipping_limit_date)
FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM item_rows)
