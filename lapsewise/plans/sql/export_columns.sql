SELECT table_name, column_name, (ordinal_position - 1)::INT AS position,
       if(data_type = 'VARCHAR', 'string', lower(data_type)) AS data_type
FROM information_schema.columns
WHERE starts_with(table_name, 'raw_') AND column_name <> 'row_no'
