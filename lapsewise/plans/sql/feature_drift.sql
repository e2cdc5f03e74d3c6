-- uses: person_orders, usable_payments, usable_reviews
WITH sides AS (
  SELECT 'current' AS side, * FROM person_orders
  UNION ALL
  SELECT 'baseline', * FROM person_orders WHERE order_purchase_timestamp < as_of - INTERVAL 180 DAY
), people AS (
  SELECT side, count(*)::DOUBLE AS customer_lifetime_orders, avg(paid) AS customer_avg_order_value,
         sum(installments) / sum(payments) AS customer_avg_installments,
         sum(scores) / sum(reviews) AS avg_review_score
  FROM sides
  LEFT JOIN (
    SELECT order_id, sum(payment_value) AS paid, sum(payment_installments) AS installments,
           count(*) AS payments
    FROM usable_payments GROUP BY ALL
  ) USING (order_id)
  LEFT JOIN (
    SELECT order_id, sum(review_score) AS scores, count(*) AS reviews FROM usable_reviews GROUP BY ALL
  ) USING (order_id)
  GROUP BY side, customer_unique_id
), cells AS (
  SELECT * FROM people UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (side))))
), deciles AS (
  SELECT feature, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
  FROM cells WHERE side = 'baseline' GROUP BY feature
), bins AS (
  SELECT feature, count_if(side = 'baseline') AS earlier, count_if(side = 'current') AS later
  FROM cells LEFT JOIN deciles USING (feature)
  GROUP BY feature, if(value IS NULL, -1, coalesce(len([e FOR e IN edges IF value > e + 1e-9]), 0))
), totals AS (
  SELECT feature, count(*) FILTER (side = 'baseline') AS baseline_people,
         count(*) FILTER (side = 'current') AS current_people,
         avg(value) FILTER (side = 'baseline') AS baseline_mean,
         avg(value) FILTER (side = 'current') AS current_mean
  FROM cells GROUP BY feature
), shares AS (
  SELECT feature, greatest(earlier / baseline_people, 1e-4) AS old_share,
         greatest(later / current_people, 1e-4) AS new_share
  FROM bins JOIN totals USING (feature) WHERE baseline_people > 0
)
SELECT totals.*, sum((new_share - old_share) * ln(new_share / old_share)) AS stability_index
FROM totals LEFT JOIN shares USING (feature) GROUP BY ALL
