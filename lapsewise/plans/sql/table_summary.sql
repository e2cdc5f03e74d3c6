-- uses: export_columns, export_sizes
SELECT *, (count(*) OVER (PARTITION BY table_name))::INT AS column_count
FROM export_columns JOIN export_sizes USING (table_name)
