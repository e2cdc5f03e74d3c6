-- uses: export_columns
-- Every cell that is neither null nor NaN, as text.
SELECT table_name, row_no::BIGINT AS row_no, column_name, data_type, text
FROM (
  SELECT 'raw_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
  UNION ALL
  SELECT 'raw_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
  UNION ALL
  SELECT 'raw_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
  UNION ALL
  SELECT 'raw_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_payments)
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
  UNION ALL
  SELECT 'raw_reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_reviews)
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
  UNION ALL
  SELECT 'raw_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
  UNION ALL
  SELECT 'raw_sellers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sellers)
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
  UNION ALL
  SELECT 'raw_geolocation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_geolocation)
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
  UNION ALL
  SELECT 'raw_category_translation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_category_translation)
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
)
JOIN export_columns USING (table_name, column_name)
WHERE NOT (data_type = 'double' AND text IN ('nan', '-nan'))
