-- Which ten products bring the most revenue?
-- A rank only looks upward, so it is taken after the cut.
SELECT
    product_id,
    product_name,
    category,
    revenue AS total_revenue,
    profit AS total_profit,
    rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM (SELECT * FROM product_sales ORDER BY revenue DESC, product_id LIMIT 10)
ORDER BY revenue_rank, product_id
