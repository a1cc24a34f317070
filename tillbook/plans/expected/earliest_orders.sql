SELECT
    order_id,
    customer_id,
    {date(order_date)} AS order_date,
    {label(order_status)} AS order_status,
    {date(shipping_date)} AS shipping_date,
    {date(delivery_date)} AS delivery_date,
    payment_id
FROM raw_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY export_row) = 1
