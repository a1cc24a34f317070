SELECT *
FROM raw_payments
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY export_row) = 1
