-- uses: person_orders
SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase,
       date_diff('second', last_purchase, as_of) // 86400 AS days_since_last_order,
       if(last_purchase < as_of - INTERVAL 180 DAY, 1, 0) AS is_churned
FROM person_orders
GROUP BY customer_unique_id, as_of
