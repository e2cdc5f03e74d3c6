-- uses: person_orders, usable_payments, usable_reviews
WITH cutoffs AS (
  SELECT unnest(generate_series(
    date_trunc('month', min(order_purchase_timestamp))::TIMESTAMP, max(as_of), INTERVAL 1 MONTH
  )) AS cutoff FROM person_orders
), known AS (
  SELECT * FROM person_orders JOIN cutoffs ON order_purchase_timestamp < cutoff
), people AS (
  SELECT cutoff, customer_unique_id, as_of, count(*) AS orders,
         max(order_purchase_timestamp) AS latest
  FROM known GROUP BY ALL HAVING latest >= cutoff - INTERVAL 180 DAY
), paid AS (
  SELECT cutoff, customer_unique_id, sum(payment_value) / count(DISTINCT order_id) AS spending,
         avg(payment_installments) AS installments
  FROM known JOIN usable_payments USING (order_id) GROUP BY ALL
), reviewed AS (
  SELECT cutoff, customer_unique_id, avg(review_score) AS score, count(*) AS reviews
  FROM known JOIN usable_reviews USING (order_id)
  WHERE parse_time(review_answer_timestamp) < cutoff GROUP BY ALL
)
SELECT cutoff::DATE AS snapshot_date, customer_unique_id, orders AS customer_lifetime_orders,
       spending AS customer_avg_order_value,
       epoch(cutoff - latest)::BIGINT // 86400 AS customer_days_since_last_order,
       installments AS customer_avg_installments, score AS avg_review_score,
       coalesce(reviews, 0) AS total_reviews,
       CASE WHEN cutoff + INTERVAL 180 DAY <= as_of THEN (NOT EXISTS (
         FROM person_orders o WHERE o.customer_unique_id = people.customer_unique_id
         AND order_purchase_timestamp BETWEEN people.cutoff AND people.cutoff + INTERVAL 180 DAY
       ))::INT END AS stays_away
FROM people
LEFT JOIN paid USING (cutoff, customer_unique_id)
LEFT JOIN reviewed USING (cutoff, customer_unique_id)
