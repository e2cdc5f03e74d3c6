-- uses: clean_orders, clean_order_items, clean_payments, clean_reviews
WITH children(relation, id) AS (
  SELECT 'orders_customers', customer_id FROM clean_orders
  UNION ALL SELECT 'items_orders', order_id FROM clean_order_items
  UNION ALL SELECT 'payments_orders', order_id FROM clean_payments
  UNION ALL SELECT 'reviews_orders', order_id FROM clean_reviews
  UNION ALL SELECT 'items_products', product_id FROM clean_order_items
  UNION ALL SELECT 'items_sellers', seller_id FROM clean_order_items
), parents(relation, id) AS (
  SELECT 'orders_customers', customer_id FROM raw_customers
  UNION SELECT 'items_orders', order_id FROM raw_orders
  UNION SELECT 'payments_orders', order_id FROM raw_orders
  UNION SELECT 'reviews_orders', order_id FROM raw_orders
  UNION SELECT 'items_products', product_id FROM raw_products
  UNION SELECT 'items_sellers', seller_id FROM raw_sellers
)
SELECT relation, count(c.relation) AS child_rows, count(c.relation) - count(c.id) AS null_key_rows,
       count(c.id) FILTER (p.id IS NULL) AS orphan_rows,
       count(p.id) FILTER (c.id IS NULL) AS childless_parents
FROM children c FULL JOIN parents p USING (relation, id)
GROUP BY ALL
