SELECT
    category,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (order_status = 'Cancelled') AS cancelled_orders,
    count(*) FILTER (order_status = 'Cancelled') AS cancelled_lines,
    {percent(cancelled_lines; total_orders)} AS cancellation_rate_pct,
    {percent(cancelled_orders; total_orders)} AS order_cancellation_rate_pct
FROM order_items_enriched JOIN clean_orders USING (order_id)
GROUP BY category
