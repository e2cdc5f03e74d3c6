-- uses: export_columns, export_cells
WITH ids AS (
  SELECT table_name, row_no, text AS id_value FROM export_cells
  WHERE table_name || '.' || column_name IN ('raw_orders.order_id', 'raw_customers.customer_id',
                                             'raw_sellers.seller_id', 'raw_products.product_id')
), spelled AS (
  SELECT table_name, id_value, row_no, column_name, coalesce('=' || text, 'missing') AS content
  FROM ids JOIN export_columns USING (table_name)
  LEFT JOIN export_cells USING (table_name, row_no, column_name)
), versions AS (
  SELECT table_name, id_value, count(*) AS row_count, count(DISTINCT contents) AS versions,
         min(row_no) AS kept_row_no
  FROM (SELECT table_name, id_value, row_no, list(content ORDER BY column_name) AS contents
        FROM spelled GROUP BY ALL)
  GROUP BY ALL
)
SELECT * FROM versions
JOIN (
  SELECT table_name, id_value, string_agg(column_name, ',' ORDER BY column_name) AS differing_columns
  FROM (SELECT table_name, id_value, column_name FROM spelled
        GROUP BY ALL HAVING count(DISTINCT content) > 1)
  GROUP BY ALL
) USING (table_name, id_value)
