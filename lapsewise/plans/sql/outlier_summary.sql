-- uses: export_columns, numeric_cells
SELECT table_name, column_name, count(value) AS value_count, q1, q3, lower_fence, upper_fence,
       count(side) AS outlier_count
FROM export_columns c LEFT JOIN numeric_cells USING (table_name, column_name)
WHERE c.data_type <> 'string'
GROUP BY ALL
