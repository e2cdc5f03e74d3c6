-- uses: translate_products
SELECT product_category_name, count(DISTINCT product_row_no) AS product_rows
FROM translate_products
WHERE product_category_name_english IS NULL
GROUP BY ALL
