SELECT order_id, customer_id, order_status,
       parse_time(order_purchase_timestamp) AS order_purchase_timestamp,
       parse_time(order_approved_at) AS order_approved_at,
       parse_time(order_delivered_carrier_date) AS order_delivered_carrier_date,
       parse_time(order_delivered_customer_date) AS order_delivered_customer_date,
       parse_time(order_estimated_delivery_date) AS order_estimated_delivery_date,
       row_no
FROM raw_orders
