WITH earning (extract_name, row_count, revenue_total) AS (
    SELECT 'kpi_summary', count(*), sum(total_revenue) FROM kpi_summary
    UNION ALL SELECT 'monthly_trends', count(*), sum(revenue) FROM monthly_trends
    UNION ALL SELECT 'category_performance', count(*), sum(revenue) FROM category_performance
    UNION ALL SELECT 'product_performance', count(*), sum(revenue) FROM product_performance
    UNION ALL SELECT 'geographic_performance', count(*), sum(revenue) FROM geographic_performance
    UNION ALL
    SELECT 'payment_method_performance', count(*), sum(revenue) FROM payment_method_performance
    UNION ALL
    SELECT 'customer_lifetime_value', count(*), sum(total_revenue) FROM customer_lifetime_value
    UNION ALL SELECT 'rfm_customer_segments', count(*), sum(monetary) FROM rfm_segments
    UNION ALL SELECT 'rfm_segment_summary', count(*), sum(total_revenue) FROM rfm_job
)
SELECT * REPLACE (round(coalesce(revenue_total, 0), 2) AS revenue_total) FROM earning
UNION ALL SELECT 'payment_status_breakdown', count(*), NULL FROM payment_status_breakdown
UNION ALL SELECT 'shipping_performance', count(*), NULL FROM shipping_performance
UNION ALL SELECT 'rating_by_category', count(*), NULL FROM rating_by_category
UNION ALL SELECT 'rating_vs_delivery_time', count(*), NULL FROM rating_vs_delivery_time
