-- uses: item_rows
SELECT * FROM item_rows QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
