SELECT seller_id, seller_zip_code_prefix,
       title_case(seller_city) AS seller_city, upper(seller_state) AS seller_state
FROM raw_sellers
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY row_no) = 1
