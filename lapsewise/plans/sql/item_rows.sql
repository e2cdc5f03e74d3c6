SELECT * REPLACE (nan_to_null(price) AS price, nan_to_null(freight_value) AS freight_value)
FROM raw_order_items
