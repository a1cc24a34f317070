WITH sizes (table_name, raw_rows, clean_rows) AS (
    SELECT 'customers', (SELECT count(*) FROM raw_customers), count(*) FROM clean_customers
    UNION ALL SELECT 'products', (SELECT count(*) FROM raw_products), count(*) FROM clean_products
    UNION ALL SELECT 'orders', (SELECT count(*) FROM raw_orders), count(*) FROM clean_orders
    UNION ALL
    SELECT 'order_items', (SELECT count(*) FROM raw_order_items), count(*) FROM clean_order_items
    UNION ALL SELECT 'payments', (SELECT count(*) FROM raw_payments), count(*) FROM clean_payments
    UNION ALL SELECT 'shipping', (SELECT count(*) FROM raw_shipping), count(*) FROM clean_shipping
    UNION ALL SELECT 'reviews', (SELECT count(*) FROM raw_reviews), count(*) FROM clean_reviews
)
SELECT *, raw_rows - clean_rows AS rows_removed FROM sizes
