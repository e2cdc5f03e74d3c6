-- uses: latest_orders, clean_geolocation
SELECT areas.*, count(geolocation_lat) AS point_count,
       median(geolocation_lat) AS latitude, median(geolocation_lng) AS longitude
FROM (
  SELECT customer_zip_code_prefix AS zip_code_prefix,
         count(*) AS people, sum(is_churned)::BIGINT AS churned_people, avg(is_churned) AS churn_rate
  FROM latest_orders GROUP BY ALL
) areas
LEFT JOIN clean_geolocation ON geolocation_zip_code_prefix = zip_code_prefix
  AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
GROUP BY ALL
