-- What margin does each earning category make?
SELECT *, percent_of(category_profit, category_revenue) AS profit_margin_pct
FROM (
    SELECT category, sum(revenue) AS category_revenue, sum(profit) AS category_profit
    FROM product_sales
    GROUP BY ALL
)
WHERE category_revenue > 0
ORDER BY category_revenue DESC, category
