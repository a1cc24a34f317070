-- How much did revenue grow from one month with sales to the next?
SELECT *, percent_of(monthly_revenue - prior_month_revenue, prior_month_revenue) AS mom_growth_pct
FROM (
    SELECT year_month, revenue AS monthly_revenue, lag(revenue) OVER months AS prior_month_revenue
    FROM monthly_sales
    WINDOW months AS (ORDER BY year_month)
)
ORDER BY year_month
