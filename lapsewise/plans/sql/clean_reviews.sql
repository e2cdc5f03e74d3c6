SELECT * REPLACE (coalesce(review_comment_title, 'No Title') AS review_comment_title,
                  coalesce(review_comment_message, 'No Message') AS review_comment_message)
FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM raw_reviews)
