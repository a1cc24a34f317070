SELECT *
FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY export_row) = 1
