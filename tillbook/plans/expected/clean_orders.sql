SELECT * REPLACE (
    coalesce(order_status, 'Unknown') AS order_status,
    if(delivery_date < order_date, NULL, delivery_date) AS delivery_date
)
FROM earliest_orders
WHERE customer_id IN (SELECT customer_id FROM raw_customers)
