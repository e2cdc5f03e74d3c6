-- uses: usable_orders, usable_customers
SELECT *, (SELECT max(order_purchase_timestamp) FROM usable_orders) AS as_of
FROM usable_orders JOIN usable_customers USING (customer_id)
