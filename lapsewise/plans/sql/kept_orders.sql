-- uses: typed_orders
SELECT * EXCLUDE (row_no) FROM typed_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no) = 1
