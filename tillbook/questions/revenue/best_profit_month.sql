-- Which month brought the most profit?
SELECT year_month, profit AS monthly_profit
FROM monthly_sales
ORDER BY profit DESC, year_month
LIMIT 1
