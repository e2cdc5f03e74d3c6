-- uses: usable_orders, usable_items, usable_payments, usable_reviews
SELECT *, count(*) AS order_count,
       count(*) * greatest(item_count, 1) * greatest(payment_count, 1) * greatest(review_count, 1)
         AS joined_rows
FROM (
  SELECT (SELECT count(*) FROM usable_items WHERE order_id = o.order_id) AS item_count,
         (SELECT count(*) FROM usable_payments WHERE order_id = o.order_id) AS payment_count,
         (SELECT count(*) FROM usable_reviews WHERE order_id = o.order_id) AS review_count
  FROM usable_orders o
)
GROUP BY item_count, payment_count, review_count
