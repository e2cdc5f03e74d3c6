-- uses: usable_orders, usable_customers, usable_items, usable_payments, usable_reviews
SELECT * FROM usable_orders
LEFT JOIN usable_customers USING (customer_id)
LEFT JOIN usable_items USING (order_id)
LEFT JOIN usable_payments USING (order_id)
LEFT JOIN usable_reviews USING (order_id)
