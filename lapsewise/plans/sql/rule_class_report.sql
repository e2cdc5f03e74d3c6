-- uses: customer_features
WITH people AS (
  SELECT is_churned AS truth, if(customer_lifetime_orders = 1, 1, 0) AS guess FROM customer_features
), classes AS (
  SELECT class::VARCHAR AS label,
         coalesce((SELECT avg((truth = guess)::INT) FROM people WHERE guess = class), 0) AS precision_score,
         coalesce((SELECT avg((truth = guess)::INT) FROM people WHERE truth = class), 0) AS recall_score,
         (SELECT count(*) FROM people WHERE truth = class) AS support
  FROM (SELECT truth AS class FROM people UNION SELECT guess FROM people)
), scored AS (
  SELECT label, precision_score, recall_score,
         if(recall_score = 0, 0, 2 * precision_score * recall_score / (precision_score + recall_score))
           AS f1_score,
         support
  FROM classes
)
SELECT *, (SELECT avg((truth = guess)::INT) FROM people) AS accuracy
FROM (
  SELECT * FROM scored
  UNION ALL
  SELECT 'macro avg', avg(COLUMNS('_score')), sum(support)::BIGINT FROM scored
  UNION ALL
  SELECT 'weighted avg', sum(COLUMNS('_score') * support) / sum(support), sum(support)::BIGINT FROM scored
)
WHERE support IS NOT NULL
