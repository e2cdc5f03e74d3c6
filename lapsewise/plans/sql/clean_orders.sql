-- uses: kept_orders
SELECT o.* REPLACE (
  coalesce(order_approved_at, order_purchase_timestamp) AS order_approved_at,
  if(o.order_status IS NULL, NULL, coalesce(order_delivered_carrier_date, shipped))
    AS order_delivered_carrier_date,
  if(o.order_status IS NULL, NULL, coalesce(order_delivered_customer_date, delivered))
    AS order_delivered_customer_date)
FROM kept_orders o
LEFT JOIN (
  SELECT order_status,
         make_timestamp(median(epoch_ms(order_delivered_carrier_date))::BIGINT * 1000) AS shipped,
         make_timestamp(median(epoch_ms(order_delivered_customer_date))::BIGINT * 1000) AS delivered
  FROM kept_orders GROUP BY ALL
) m ON o.order_status = m.order_status
