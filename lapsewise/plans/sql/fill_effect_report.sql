-- uses: filled_order_cells, translate_products
WITH reviews AS (SELECT DISTINCT * EXCLUDE (row_no) FROM raw_reviews)
SELECT column_name, count(*) AS row_count, count(*) FILTER (was_null) AS missing_before,
       count(*) FILTER (was_null AND NOT is_null) AS filled,
       count(*) FILTER (is_null AND NOT was_null) AS erased, count(*) FILTER (is_null) AS missing_after
FROM (
  SELECT column_name, raw_time IS NULL AS was_null, filled_time IS NULL AS is_null
  FROM filled_order_cells
  UNION ALL SELECT 'review_comment_title', review_comment_title IS NULL, false FROM reviews
  UNION ALL SELECT 'review_comment_message', review_comment_message IS NULL, false FROM reviews
  UNION ALL SELECT 'product_category_name_english', product_category_name_english IS NULL, false
    FROM translate_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_row_no, translation_row_no) = 1
)
GROUP BY ALL
