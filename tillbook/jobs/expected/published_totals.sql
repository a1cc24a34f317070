SELECT 'orders' AS table_name, count(*) AS row_count, coalesce(sum(revenue), 0) AS total
FROM orders_enriched
UNION ALL SELECT 'order_items', count(*), coalesce(sum(revenue), 0) FROM order_items_enriched
UNION ALL SELECT 'rfm_segments', count(*), coalesce(sum(monetary), 0) FROM rfm_measures
UNION ALL SELECT 'customers', count(*), NULL FROM clean_customers
UNION ALL SELECT 'products', count(*), NULL FROM clean_products
UNION ALL SELECT 'payments', count(*), NULL FROM clean_payments
UNION ALL SELECT 'shipping', count(*), NULL FROM clean_shipping
UNION ALL SELECT 'reviews', count(*), NULL FROM clean_reviews
