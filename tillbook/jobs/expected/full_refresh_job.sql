WITH earning (table_name, stage, row_count, revenue_total) AS (
    SELECT 'order_items_enriched', 2, count(*), sum(revenue) FROM order_items_enriched
    UNION ALL SELECT 'orders_enriched', 2, count(*), sum(revenue) FROM orders_enriched
    UNION ALL SELECT 'customer_features', 2, count(*), sum(total_revenue) FROM customer_features
    UNION ALL SELECT 'rfm_segments', 3, count(*), sum(monetary) FROM rfm_segments
    UNION ALL
    SELECT 'rfm_segment_summary', 3, count(*), sum(total_revenue::DECIMAL(28, 2)) FROM rfm_job
    UNION ALL
    SELECT 'customer_lifetime_value', 4, count(*), sum(total_revenue) FROM customer_lifetime_value
)
SELECT * REPLACE (coalesce(revenue_total, 0)::DOUBLE AS revenue_total) FROM earning
UNION ALL SELECT 'clean_' || table_name, 1, clean_rows, NULL FROM cleaning_job
