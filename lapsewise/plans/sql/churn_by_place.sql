-- uses: latest_orders
SELECT level, customer_state, customer_city,
       count(*) AS people, sum(is_churned)::BIGINT AS churned_people, avg(is_churned) AS churn_rate
FROM (
  SELECT 'city' AS level, customer_state, customer_city, is_churned FROM latest_orders
  UNION ALL SELECT 'state', customer_state, NULL, is_churned FROM latest_orders
  UNION ALL SELECT 'all', NULL, NULL, is_churned FROM latest_orders
)
GROUP BY ALL
