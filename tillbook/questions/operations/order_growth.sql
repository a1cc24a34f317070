-- How much did the number of orders grow from one month with sales to the next?
SELECT *, percent_of(order_count - prior_month_orders, prior_month_orders) AS order_growth_pct
FROM (
    SELECT year_month, orders AS order_count, lag(orders) OVER months AS prior_month_orders
    FROM monthly_sales
    WINDOW months AS (ORDER BY year_month)
)
ORDER BY year_month
