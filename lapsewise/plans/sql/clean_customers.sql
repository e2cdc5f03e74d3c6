SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       title_case(customer_city) AS customer_city, upper(customer_state) AS customer_state
FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no) = 1
