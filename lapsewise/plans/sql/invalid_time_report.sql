-- uses: export_cells
SELECT table_name, row_no, column_name, text AS raw_text
FROM export_cells
WHERE table_name IN ('raw_orders', 'raw_order_items')
  AND regexp_matches(column_name, '_(timestamp|at|date)$')
  AND parse_time(text) IS NULL
