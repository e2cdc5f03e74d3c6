SELECT p.row_no AS product_row_no, t.row_no AS translation_row_no, product_id,
       p.product_category_name, product_category_name_english
FROM raw_products p
LEFT JOIN raw_category_translation t
  ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name
