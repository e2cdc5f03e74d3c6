-- uses: churn_feature_rows
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (
  SELECT *, quantile_cont(customer_avg_order_value, 0.25) OVER () AS q1,
            quantile_cont(customer_avg_order_value, 0.75) OVER () AS q3
  FROM churn_feature_rows
)
WHERE customer_avg_order_value BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9
