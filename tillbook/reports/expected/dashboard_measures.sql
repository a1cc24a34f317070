SELECT
    total_revenue,
    total_profit,
    total_orders,
    total_customers,
    total_revenue / nullif(total_orders, 0) AS average_order_value,
    total_profit / nullif(total_revenue, 0) AS profit_margin,
    (SELECT avg((frequency > 1)::INT) FROM rfm_segments) AS repeat_customer_rate,
    (
        SELECT sum(if(segment = 'Champions', monetary, 0)) / nullif(sum(monetary), 0)
        FROM rfm_segments
    ) AS champions_revenue_share,
    (SELECT avg(avg_delivery_days) FROM shipping_performance) AS average_delivery_days
FROM kpi_summary
