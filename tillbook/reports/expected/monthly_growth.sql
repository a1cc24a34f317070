SELECT
    year_month,
    sales_sum::DOUBLE AS monthly_revenue,
    (lag(sales_sum) OVER w)::DOUBLE AS prior_month_revenue,
    {percent(sales_sum - lag(sales_sum) OVER w; lag(sales_sum) OVER w)} AS mom_growth_pct,
    orders AS order_count,
    lag(orders) OVER w AS prior_month_orders,
    {percent(orders - lag(orders) OVER w; lag(orders) OVER w)} AS order_growth_pct,
    (sum(sales_sum) OVER w)::DOUBLE AS running_revenue,
    {ratio(sum(sales_sum) OVER recent; count(*) OVER recent)} AS rolling_3mo_avg_revenue
FROM month_sums
WINDOW w AS (ORDER BY year_month), recent AS (ORDER BY year_month ROWS 2 PRECEDING)
