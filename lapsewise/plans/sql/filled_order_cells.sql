-- uses: kept_orders, clean_orders
SELECT k.order_id, k.order_status, k.order_purchase_timestamp,
       unnest(['order_approved_at', 'order_delivered_carrier_date', 'order_delivered_customer_date'])
         AS column_name,
       unnest([k.order_approved_at, k.order_delivered_carrier_date, k.order_delivered_customer_date])
         AS raw_time,
       unnest([c.order_approved_at, c.order_delivered_carrier_date, c.order_delivered_customer_date])
         AS filled_time
FROM kept_orders k JOIN clean_orders c ON k.order_id IS NOT DISTINCT FROM c.order_id
