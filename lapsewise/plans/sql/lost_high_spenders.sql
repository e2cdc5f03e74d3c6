-- uses: churn_feature_rows
SELECT customer_unique_id, count(DISTINCT order_id) AS high_orders,
       max(payment_value) AS largest_payment, customer_days_since_last_order, avg_review_score
FROM churn_feature_rows
WHERE is_high_spender = 1 AND is_churned = 1
GROUP BY ALL
