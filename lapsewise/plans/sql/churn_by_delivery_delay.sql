-- uses: latest_orders, kept_orders
SELECT CASE WHEN k.order_delivered_customer_date IS NULL THEN 'unknown'
            WHEN k.order_delivered_customer_date::DATE > k.order_estimated_delivery_date::DATE THEN 'late'
            ELSE 'on_time' END AS delivery,
       count(*) AS people, sum(is_churned)::BIGINT AS churned_people, avg(is_churned) AS churn_rate
FROM latest_orders JOIN kept_orders k USING (order_id)
GROUP BY ALL
