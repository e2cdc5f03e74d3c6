-- uses: merge_order_rows, customer_features
SELECT order_id, order_item_id, payment_sequential, review_id, payment_value, customer_unique_id,
       f.* EXCLUDE (customer_unique_id),
       if(payment_value > quantile_cont(payment_value, 0.9) OVER () + 1e-9, 1, 0) AS is_high_spender
FROM merge_order_rows LEFT JOIN customer_features f USING (customer_unique_id)
