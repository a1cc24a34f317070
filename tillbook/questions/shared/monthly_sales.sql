-- One row per month with sales; few enough for windows over all of them.
SELECT year_month, sum(revenue) AS revenue, sum(profit) AS profit, count(*) AS orders
FROM sales
WHERE year_month IS NOT NULL
GROUP BY ALL
