-- uses: person_orders
WITH days AS (
  SELECT DISTINCT customer_unique_id, order_purchase_timestamp::DATE AS day, as_of::DATE AS today
  FROM person_orders
), pauses AS (
  SELECT if(lag(day) OVER person IS NULL, 'first', 'repeat') AS purchase,
         (coalesce(lead(day) OVER person, today) - day)::INT AS pause_days,
         lead(day) OVER person IS NOT NULL AS has_ended
  FROM days WINDOW person AS (PARTITION BY customer_unique_id ORDER BY day)
), steps AS (
  SELECT ended.purchase, ended.pause_days, count(*) AS pauses_seen,
         count(*) FILTER (pauses.has_ended AND pauses.pause_days = ended.pause_days) AS comebacks
  FROM (SELECT DISTINCT purchase, pause_days FROM pauses WHERE has_ended) AS ended
  JOIN pauses ON pauses.purchase = ended.purchase AND pauses.pause_days >= ended.pause_days
  GROUP BY ended.purchase, ended.pause_days
)
SELECT *, 1 - product(1 - comebacks / pauses_seen) OVER (PARTITION BY purchase ORDER BY pause_days)
       AS returned_share
FROM steps
