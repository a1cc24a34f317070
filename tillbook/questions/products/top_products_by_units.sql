-- Which ten products sell the most units?
SELECT product_id, product_name, category, units AS units_sold, revenue AS total_revenue
FROM product_sales
ORDER BY units DESC, product_id
LIMIT 10
