-- uses: numeric_cells
SELECT table_name, column_name, row_no, value, side FROM numeric_cells WHERE side IS NOT NULL
