-- uses: person_orders
SELECT activity_date,
       count(*) FILTER (order_purchase_timestamp::DATE = activity_date) AS order_count,
       count(DISTINCT customer_unique_id) AS active_people
FROM (
  SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE,
                                INTERVAL 1 DAY))::DATE AS activity_date
  FROM person_orders
)
LEFT JOIN person_orders ON order_purchase_timestamp::DATE BETWEEN activity_date - 180 AND activity_date
GROUP BY ALL
