-- uses: merge_order_rows
SELECT customer_unique_id, count(*) AS customer_lifetime_orders,
       avg(payment_value) AS customer_avg_order_value,
       date_diff('second', max(order_purchase_timestamp), as_of) // 86400
         AS customer_days_since_last_order,
       avg(payment_installments) AS customer_avg_installments, avg(review_score) AS avg_review_score,
       count(review_id) AS total_reviews,
       if(max(order_purchase_timestamp) < as_of - INTERVAL 180 DAY, 1, 0) AS is_churned
FROM (SELECT *, max(order_purchase_timestamp) OVER () AS as_of FROM merge_order_rows)
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id, as_of
