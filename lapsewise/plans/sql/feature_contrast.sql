-- uses: customer_features
SELECT feature, count(value) AS people, count(*) - count(value) AS missing_people,
       avg(value) FILTER (is_churned = 1) AS mean_churned,
       avg(value) FILTER (is_churned = 0) AS mean_active,
       nullif(corr(value, is_churned), 'NaN') AS correlation
FROM (SELECT COLUMNS(* EXCLUDE (customer_unique_id))::DOUBLE FROM customer_features)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (is_churned))))
GROUP BY ALL
