-- uses: sold_items, clean_sellers, usable_reviews
SELECT seller_id, seller_state, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_unique_id) AS people,
       count(DISTINCT customer_unique_id) FILTER (is_churned = 1) AS churned_people,
       churned_people / people AS churn_rate, avg_review_score
FROM sold_items
LEFT JOIN clean_sellers USING (seller_id)
LEFT JOIN (
  SELECT seller_id, avg(review_score) AS avg_review_score
  FROM (SELECT DISTINCT seller_id, order_id FROM sold_items) JOIN usable_reviews USING (order_id)
  GROUP BY ALL
) USING (seller_id)
GROUP BY seller_id, seller_state, avg_review_score
