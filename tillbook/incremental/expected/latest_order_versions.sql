SELECT * REPLACE (if(delivery_date < order_date, NULL, delivery_date) AS delivery_date)
FROM (
    SELECT
        order_id,
        customer_id,
        {date(order_date)} AS order_date,
        coalesce({label(order_status)}, 'Unknown') AS order_status,
        {date(shipping_date)} AS shipping_date,
        {date(delivery_date)} AS delivery_date,
        payment_id,
        update_id
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
