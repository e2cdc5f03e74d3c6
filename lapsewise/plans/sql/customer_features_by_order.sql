-- uses: churn_labels, person_orders, usable_payments, usable_reviews
SELECT customer_unique_id, customer_lifetime_orders, customer_avg_order_value,
       days_since_last_order AS customer_days_since_last_order, customer_avg_installments,
       avg_review_score, coalesce(total_reviews, 0) AS total_reviews, is_churned
FROM churn_labels
JOIN (SELECT customer_unique_id, count(*) AS customer_lifetime_orders FROM person_orders GROUP BY ALL)
  USING (customer_unique_id)
LEFT JOIN (
  SELECT customer_unique_id, sum(payment_value) / count(DISTINCT order_id) AS customer_avg_order_value,
         avg(payment_installments) AS customer_avg_installments
  FROM person_orders JOIN usable_payments USING (order_id) GROUP BY ALL
) USING (customer_unique_id)
LEFT JOIN (
  SELECT customer_unique_id, avg(review_score) AS avg_review_score, count(*) AS total_reviews
  FROM person_orders JOIN usable_reviews USING (order_id) GROUP BY ALL
) USING (customer_unique_id)
