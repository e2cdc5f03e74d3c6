-- uses: person_orders
SELECT customer_unique_id, as_of, order_purchase_timestamp AS purchased,
       lag(order_purchase_timestamp) OVER (
         PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp) AS previous
FROM person_orders
