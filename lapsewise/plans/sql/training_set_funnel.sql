-- uses: churn_feature_rows, trimmed_feature_rows
WITH stages AS (
  SELECT stage, count(*) AS row_count, count(*) FILTER (is_churned = 1) AS churned_rows,
         count(*) FILTER (is_churned = 0) AS active_rows, count(DISTINCT customer_unique_id) AS people
  FROM (
    SELECT 'joined' AS stage, customer_unique_id, is_churned FROM churn_feature_rows
    UNION ALL SELECT 'with_person', customer_unique_id, is_churned FROM churn_feature_rows
      WHERE customer_unique_id IS NOT NULL
    UNION ALL SELECT 'with_payment', customer_unique_id, is_churned FROM churn_feature_rows
      WHERE customer_avg_order_value IS NOT NULL
    UNION ALL SELECT 'trimmed', customer_unique_id, is_churned FROM trimmed_feature_rows
  )
  GROUP BY ALL
)
SELECT * FROM stages
UNION ALL
SELECT 'balanced', 2 * churned_rows, churned_rows, churned_rows, NULL FROM stages WHERE stage = 'trimmed'
