-- uses: item_rows
SELECT row_no, seller_id, price, median_price,
       if(seller_id IS NULL, NULL, coalesce(price, median_price)) AS filled_price
FROM item_rows
LEFT JOIN (SELECT seller_id, median(price) AS median_price FROM item_rows GROUP BY ALL)
  USING (seller_id)
