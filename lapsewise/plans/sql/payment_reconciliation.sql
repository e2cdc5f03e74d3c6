-- uses: clean_orders, clean_order_items, clean_payments
SELECT order_id, coalesce(billed, 0) AS billed_total, coalesce(paid, 0) AS paid_total,
       CASE WHEN item_gap OR payment_gap THEN 'missing_amount'
            WHEN billed IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payment'
            WHEN paid > billed THEN 'overpaid' ELSE 'underpaid' END AS problem
FROM clean_orders
LEFT JOIN (
  SELECT order_id, sum(price + freight_value) AS billed,
         bool_or(price IS NULL OR freight_value IS NULL) AS item_gap
  FROM clean_order_items GROUP BY ALL
) USING (order_id)
LEFT JOIN (
  SELECT order_id, sum(payment_value) AS paid, bool_or(payment_value IS NULL) AS payment_gap
  FROM clean_payments GROUP BY ALL
) USING (order_id)
WHERE item_gap OR payment_gap OR abs(paid_total - billed_total) > 0.015
