-- What share of revenue does each category hold?
SELECT category, category_revenue, percent_of(category_revenue, overall) AS pct_of_total_revenue
FROM (
    SELECT category, sum(revenue) AS category_revenue, sum(sum(revenue)) OVER () AS overall
    FROM product_sales
    GROUP BY category
)
ORDER BY category_revenue DESC, category
