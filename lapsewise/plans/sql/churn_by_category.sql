-- uses: sold_items, clean_products
SELECT coalesce(product_category_name_english, 'Unknown') AS category, count(*) AS item_count,
       count(DISTINCT customer_unique_id) AS people,
       count(DISTINCT customer_unique_id) FILTER (is_churned = 1) AS churned_people,
       churned_people / people AS churn_rate, sum(price) AS revenue,
       coalesce(sum(price) FILTER (is_churned = 1), 0) AS churned_revenue
FROM sold_items LEFT JOIN clean_products USING (product_id)
GROUP BY category
