-- What did each month bring in?
SELECT year_month, revenue AS monthly_revenue, profit AS monthly_profit, orders AS monthly_orders
FROM monthly_sales
ORDER BY year_month
