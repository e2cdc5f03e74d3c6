-- uses: clean_orders, clean_customers, clean_order_items, clean_payments, clean_reviews
WITH gaps AS (
  SELECT 'clean_orders' AS cleaner, *
  FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*) IS NULL FROM clean_orders)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
  UNION ALL
  SELECT 'clean_customers', *
  FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*) IS NULL FROM clean_customers)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
  UNION ALL
  SELECT 'clean_order_items', *
  FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*) IS NULL FROM clean_order_items)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
  UNION ALL
  SELECT 'clean_payments', *
  FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*) IS NULL FROM clean_payments)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
  UNION ALL
  SELECT 'clean_reviews', *
  FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*) IS NULL FROM clean_reviews)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT cleaner, column_name, count(*) FILTER (is_null) AS null_rows,
       count(*) FILTER (is_null AND nulls = 1) AS sole_cause_rows, count(*) AS table_rows,
       count(*) FILTER (nulls > 0) AS dropped_rows
FROM (SELECT *, count(*) FILTER (is_null) OVER (PARTITION BY cleaner, row_no) AS nulls FROM gaps)
GROUP BY ALL
