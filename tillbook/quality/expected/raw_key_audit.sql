WITH owned (table_name, column_name, key_value) AS (
    SELECT 'raw_customers', 'customer_id', customer_id FROM raw_customers
    UNION ALL SELECT 'raw_products', 'product_id', product_id FROM raw_products
    UNION ALL SELECT 'raw_orders', 'order_id', order_id FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'order_item_id', order_item_id FROM raw_order_items
    UNION ALL SELECT 'raw_payments', 'payment_id', payment_id FROM raw_payments
    UNION ALL SELECT 'raw_shipping', 'shipping_id', shipping_id FROM raw_shipping
    UNION ALL SELECT 'raw_reviews', 'review_id', review_id FROM raw_reviews
),
referred (table_name, column_name, key_value) AS (
    SELECT 'raw_orders', 'customer_id', customer_id FROM raw_orders
    UNION ALL SELECT 'raw_reviews', 'customer_id', customer_id FROM raw_reviews
    UNION ALL SELECT 'raw_order_items', 'product_id', product_id FROM raw_order_items
    UNION ALL SELECT 'raw_reviews', 'product_id', product_id FROM raw_reviews
    UNION ALL SELECT 'raw_order_items', 'order_id', order_id FROM raw_order_items
    UNION ALL SELECT 'raw_payments', 'order_id', order_id FROM raw_payments
    UNION ALL SELECT 'raw_shipping', 'order_id', order_id FROM raw_shipping
    UNION ALL SELECT 'raw_reviews', 'order_id', order_id FROM raw_reviews
)
SELECT *, 'duplicate' AS problem, count(*) AS occurrences
FROM owned
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT *, 'orphan', count(*)
FROM referred ANTI JOIN owned USING (column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
