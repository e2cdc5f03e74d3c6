-- uses: person_orders
WITH months AS (
  SELECT month_start, least(month_start + INTERVAL 1 MONTH - INTERVAL 1 SECOND, as_of) AS cutoff
  FROM (
    SELECT as_of, unnest(generate_series(first_month, as_of, INTERVAL 1 MONTH)) AS month_start
    FROM (SELECT as_of, date_trunc('month', min(order_purchase_timestamp)) AS first_month
          FROM person_orders GROUP BY ALL)
  )
), states AS (
  SELECT month_start, max(order_purchase_timestamp) < cutoff - INTERVAL 180 DAY AS is_lost,
         lag(is_lost) OVER (PARTITION BY customer_unique_id ORDER BY month_start) AS was_lost
  FROM months JOIN person_orders ON order_purchase_timestamp <= cutoff
  GROUP BY month_start, cutoff, customer_unique_id
)
SELECT month_start::DATE AS month_start, count(*) AS people, count(*) FILTER (is_lost) AS churned_people,
       count(*) FILTER (was_lost IS NULL) AS new_people,
       count(*) FILTER (is_lost AND NOT was_lost) AS newly_churned,
       count(*) FILTER (was_lost AND NOT is_lost) AS won_back
FROM states
GROUP BY ALL
