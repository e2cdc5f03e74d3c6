-- uses: translate_products
SELECT product_id, title_case(category) AS product_category_name_english
FROM (
  SELECT *, coalesce(product_category_name_english, product_category_name, 'Unknown') AS category
  FROM translate_products
)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_row_no, translation_row_no) = 1
