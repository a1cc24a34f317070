-- Which month brought the most revenue?
SELECT year_month, revenue AS monthly_revenue
FROM monthly_sales
ORDER BY revenue DESC, year_month
LIMIT 1
