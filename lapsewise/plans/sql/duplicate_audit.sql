-- uses: export_sizes, translate_products, item_rows, payment_rows, geolocation_rows
SELECT table_name, coalesce(sum(size), 0)::BIGINT AS rows_before,
       coalesce(sum(size) FILTER (size > 1), 0)::BIGINT AS duplicate_rows,
       rows_before - count(size) AS rows_removed, count(size) AS rows_after
FROM export_sizes
LEFT JOIN (
  SELECT 'raw_orders' AS table_name, count(*) AS size FROM raw_orders GROUP BY order_id
  UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers GROUP BY customer_id
  UNION ALL SELECT 'raw_sellers', count(*) FROM raw_sellers GROUP BY seller_id
  UNION ALL SELECT 'raw_products', count(*) FROM translate_products GROUP BY product_id
  UNION ALL SELECT 'raw_order_items', size
    FROM (SELECT * EXCLUDE (row_no), count(*) AS size FROM item_rows GROUP BY ALL)
  UNION ALL SELECT 'raw_payments', size
    FROM (SELECT * EXCLUDE (row_no), count(*) AS size FROM payment_rows GROUP BY ALL)
  UNION ALL SELECT 'raw_reviews', size
    FROM (SELECT * EXCLUDE (row_no), count(*) AS size FROM raw_reviews GROUP BY ALL)
  UNION ALL SELECT 'raw_geolocation', size
    FROM (SELECT * EXCLUDE (row_no), count(*) AS size FROM geolocation_rows GROUP BY ALL)
) USING (table_name)
WHERE table_name <> 'raw_category_translation'
GROUP BY table_name
