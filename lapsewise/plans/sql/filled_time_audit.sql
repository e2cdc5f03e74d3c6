-- uses: filled_order_cells
SELECT order_id, column_name, order_status, order_purchase_timestamp, filled_time,
       if(filled_time < order_purchase_timestamp, 1, 0) AS before_purchase
FROM filled_order_cells
WHERE column_name <> 'order_approved_at' AND raw_time IS NULL AND filled_time IS NOT NULL
