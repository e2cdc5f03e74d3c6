-- uses: person_orders, churn_labels
SELECT * FROM person_orders JOIN churn_labels USING (customer_unique_id)
QUALIFY row_number() OVER (
  PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp DESC, order_id) = 1
