-- uses: payment_rows
SELECT * EXCLUDE (q1, q3)
FROM (
  SELECT *, quantile_cont(payment_value, 0.25) OVER () AS q1,
            quantile_cont(payment_value, 0.75) OVER () AS q3
  FROM payment_rows
)
WHERE payment_value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
