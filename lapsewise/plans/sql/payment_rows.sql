SELECT * REPLACE (nan_to_null(payment_value) AS payment_value) FROM raw_payments
