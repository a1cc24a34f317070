-- Which ten products make the worst margin, among those that sold 10 units or more?
SELECT
    product_id,
    product_name,
    category,
    units AS units_sold,
    revenue AS total_revenue,
    profit AS total_profit,
    profit_margin_pct
FROM product_sales
WHERE units >= 10 AND margin IS NOT NULL
ORDER BY profit_margin_pct, product_id
LIMIT 10
