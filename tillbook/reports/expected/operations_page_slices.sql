SELECT
    if(grouping(shipping_method) = 1, '(all)', coalesce(shipping_method, '(none)'))
        AS shipping_method,
    if(grouping(payment_method) = 1, '(all)', coalesce(payment_method, '(none)')) AS payment_method,
    count(*) AS orders,
    sum(revenue)::DOUBLE AS revenue,
    count(*) FILTER (payment_status = 'Failed') AS failed_payments,
    count(delivery_days) AS delivered_orders,
    count(*) FILTER (delivery_days > 7) AS late_orders,
    avg(delivery_days) AS average_delivery_days
FROM orders_enriched
GROUP BY CUBE (shipping_method, payment_method)
HAVING count(*) > 0
