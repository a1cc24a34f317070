SELECT
    order_id, versions, update_id, customer_id,
    order_date, order_status, shipping_date, delivery_date
FROM latest_order_versions
JOIN (SELECT order_id, count(DISTINCT update_id) AS versions FROM order_updates GROUP BY order_id)
    USING (order_id)
