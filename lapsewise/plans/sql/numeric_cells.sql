-- uses: export_cells
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       CASE WHEN value < lower_fence - 1e-9 THEN 'low' WHEN value > upper_fence + 1e-9 THEN 'high' END
         AS side
FROM (
  SELECT *, quantile_cont(value, 0.25) OVER same AS q1, quantile_cont(value, 0.75) OVER same AS q3
  FROM (SELECT *, try_cast(text AS DOUBLE) AS value FROM export_cells WHERE data_type <> 'string')
  WINDOW same AS (PARTITION BY table_name, column_name)
)
