-- Which 15 sub-categories bring the most revenue?
SELECT
    category, sub_category, sum(revenue) AS revenue, sum(profit) AS profit, sum(units) AS units_sold
FROM product_sales
GROUP BY ALL
ORDER BY revenue DESC, category NULLS LAST, sub_category NULLS LAST
LIMIT 15
