-- Which ten products make the best margin, among those that sold 20 units or more?
SELECT
    product_id,
    product_name,
    category,
    units AS units_sold,
    revenue AS total_revenue,
    profit AS total_profit,
    profit_margin_pct
FROM product_sales
WHERE units >= 20 AND margin IS NOT NULL
ORDER BY profit_margin_pct DESC, product_id
LIMIT 10
