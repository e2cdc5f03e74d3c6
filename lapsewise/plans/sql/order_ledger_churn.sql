SELECT o_custkey, count(*) AS order_count, avg(nan_to_null(o_totalprice)) AS avg_order_value,
       date_diff('microsecond', max(o_orderdate), as_of) // 86400000000 AS days_since_last_order,
       if(max(o_orderdate) < as_of - INTERVAL 180 DAY, 1, 0) AS is_churned
FROM (SELECT *, max(o_orderdate) OVER () AS as_of FROM orders WHERE o_orderdate IS NOT NULL)
WHERE o_custkey IS NOT NULL
GROUP BY o_custkey, as_of
