-- uses: export_columns, export_sizes, export_cells
SELECT table_name, column_name, row_count, row_count - count(text) AS missing_count,
       if(row_count = 0, NULL, printf('%.2f%%', missing_count / row_count * 100)) AS missing_percentage
FROM export_columns
JOIN export_sizes USING (table_name)
LEFT JOIN export_cells USING (table_name, column_name)
GROUP BY table_name, column_name, row_count
