-- uses: trimmed_feature_rows, feature_statistics
SELECT order_id, customer_unique_id,
  (SELECT if(deviation = 0, 0, (coalesce(customer_lifetime_orders, median_value) - mean_value) / deviation)
   FROM feature_statistics WHERE feature = 'customer_lifetime_orders') AS customer_lifetime_orders,
  (SELECT if(deviation = 0, 0, (coalesce(customer_avg_order_value, median_value) - mean_value) / deviation)
   FROM feature_statistics WHERE feature = 'customer_avg_order_value') AS customer_avg_order_value,
  (SELECT if(deviation = 0, 0, (coalesce(customer_avg_installments, median_value) - mean_value) / deviation)
   FROM feature_statistics WHERE feature = 'customer_avg_installments') AS customer_avg_installments,
  (SELECT if(deviation = 0, 0, (coalesce(avg_review_score, median_value) - mean_value) / deviation)
   FROM feature_statistics WHERE feature = 'avg_review_score') AS avg_review_score,
  is_churned
FROM trimmed_feature_rows
