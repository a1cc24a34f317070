SELECT 'customers' AS table_name, count(*) AS row_count, 8 AS column_count FROM clean_customers
UNION ALL SELECT 'products', count(*), 7 FROM clean_products
UNION ALL SELECT 'orders', count(*), 32 FROM orders_enriched
UNION ALL SELECT 'order_items', count(*), 16 FROM order_items_enriched
UNION ALL SELECT 'payments', count(*), 5 FROM clean_payments
UNION ALL SELECT 'shipping', count(*), 6 FROM clean_shipping
UNION ALL SELECT 'reviews', count(*), 6 FROM clean_reviews
UNION ALL SELECT 'rfm_segments', count(*), 14 FROM rfm_segments
