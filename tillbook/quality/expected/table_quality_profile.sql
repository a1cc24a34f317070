WITH records (layer, table_name, id, cells) AS (
    SELECT 'raw', 'customers', customer_id, [UNPACK(COLUMNS(*)::TEXT)] FROM raw_customers
    UNION ALL
    SELECT 'raw', 'products', product_id, [UNPACK(COLUMNS(*)::TEXT)] FROM raw_products
    UNION ALL
    SELECT 'raw', 'orders', order_id, [UNPACK(COLUMNS(*)::TEXT)] FROM raw_orders
    UNION ALL
    SELECT 'raw', 'order_items', order_item_id, [UNPACK(COLUMNS(*)::TEXT)] FROM raw_order_items
    UNION ALL
    SELECT 'raw', 'reviews', review_id, [UNPACK(COLUMNS(*)::TEXT)] FROM raw_reviews
    UNION ALL
    SELECT 'raw', 'shipping', shipping_id, [UNPACK(COLUMNS(*)::TEXT)] FROM raw_shipping
    UNION ALL
    SELECT 'processed', 'customers', customer_id, [UNPACK(COLUMNS(*)::TEXT)] FROM clean_customers
    UNION ALL
    SELECT 'processed', 'products', product_id, [UNPACK(COLUMNS(*)::TEXT)] FROM clean_products
    UNION ALL
    SELECT 'processed', 'orders', order_id, [UNPACK(COLUMNS(*)::TEXT)] FROM orders_enriched
    UNION ALL
    SELECT 'processed', 'order_items', order_item_id, [UNPACK(COLUMNS(*)::TEXT)]
    FROM order_items_enriched
    UNION ALL
    SELECT 'processed', 'reviews', review_id, [UNPACK(COLUMNS(*)::TEXT)] FROM clean_reviews
    UNION ALL
    SELECT 'processed', 'shipping', shipping_id, [UNPACK(COLUMNS(*)::TEXT)] FROM clean_shipping
),
profiled AS (
    SELECT unnest(['raw', 'processed']) AS layer, table_name
    FROM unnest(['customers', 'products', 'orders', 'order_items', 'reviews', 'shipping'])
        AS tables (table_name)
)
SELECT
    layer,
    table_name,
    count(id) AS row_count,
    count(id) - count(DISTINCT id) AS duplicate_keys,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS total_nulls
FROM profiled LEFT JOIN records USING (layer, table_name)
GROUP BY layer, table_name
