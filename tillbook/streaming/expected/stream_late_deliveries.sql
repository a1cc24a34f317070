SELECT
    order_id, customer_id, order_date, o.delivery_date, delivery_days,
    shipping_id, s.shipping_method
FROM orders_enriched AS o JOIN clean_shipping AS s USING (order_id)
WHERE delivery_days > 7
