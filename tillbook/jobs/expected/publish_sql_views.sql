SELECT
    view_name,
    year_month,
    count(*) AS row_count,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue,
    coalesce(sum(profit), 0)::DOUBLE AS profit
FROM (
    SELECT 'sales' AS view_name, year_month, customer_id, revenue, profit FROM sales
    UNION ALL
    SELECT 'sold_lines', year_month, customer_id, line.revenue, line.profit
    FROM order_items_enriched AS line JOIN sales USING (order_id)
)
GROUP BY ALL
