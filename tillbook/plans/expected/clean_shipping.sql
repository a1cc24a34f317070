SELECT *
FROM (
    SELECT
        shipping_id,
        order_id,
        {date(shipping_date)} AS shipping_date,
        {date(delivery_date)} AS delivery_date,
        shipping_method,
        coalesce(
            shipping_cost,
            round(median(shipping_cost::DECIMAL(20, 3)) OVER (PARTITION BY shipping_method), 2)
        )::DECIMAL(18, 2) AS shipping_cost
    FROM earliest_shipments
)
WHERE order_id IN (SELECT order_id FROM clean_orders)
