-- uses: person_orders
WITH purchases AS (
  SELECT customer_unique_id, as_of, date_trunc('month', order_purchase_timestamp)::DATE AS month,
         min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month,
  FROM person_orders
), cells AS (
  SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_people,
         unnest(range(date_diff('month', cohort_month, max(as_of)) + 1))::INT AS months_since
  FROM purchases GROUP BY cohort_month
)
SELECT c.cohort_month, months_since, count(month) AS order_count,
       count(DISTINCT customer_unique_id) AS buyers, cohort_people,
       buyers / cohort_people AS retention_rate
FROM cells c LEFT JOIN purchases p
  ON p.cohort_month = c.cohort_month AND date_diff('month', p.cohort_month, month) = months_since
GROUP BY c.cohort_month, months_since, cohort_people
