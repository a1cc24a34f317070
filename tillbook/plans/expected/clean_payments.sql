SELECT
    payment_id,
    order_id,
    {label(payment_method)} AS payment_method,
    {label(payment_status)} AS payment_status,
    if(payment_amount > 0, payment_amount, 0)::DECIMAL(18, 2) AS payment_amount
FROM earliest_payments
WHERE order_id IN (SELECT order_id FROM clean_orders)
