-- uses: churn_labels, latest_orders, purchase_pauses
SELECT idle_days, (SELECT count(*) FROM churn_labels) AS people,
       (SELECT count(*) FROM latest_orders WHERE last_purchase < as_of - to_days(idle_days))
         AS churned_people,
       (SELECT avg((last_purchase < as_of - to_days(idle_days))::INT) FROM latest_orders) AS churn_rate,
       (SELECT count(DISTINCT customer_unique_id) FROM purchase_pauses
        WHERE previous < purchased - to_days(idle_days)) AS returned_people
FROM (VALUES (30), (60), (90), (180), (270), (365)) choices(idle_days)
