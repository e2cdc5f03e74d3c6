-- uses: usable_items, person_orders, churn_labels
SELECT i.*, customer_unique_id, is_churned
FROM usable_items i JOIN person_orders USING (order_id) JOIN churn_labels USING (customer_unique_id)
