SELECT year_month, sum(revenue) AS sales_sum, sum(profit) AS profit_sum, count(*) AS orders
FROM dated_sales
GROUP BY year_month
