SELECT
    year_month,
    sum(if(year_month = first_month, revenue, 0))::DOUBLE AS new_customer_revenue,
    sum(if(year_month = first_month, 0, revenue))::DOUBLE AS returning_customer_revenue,
    sum(if(is_first_order, revenue, 0))::DOUBLE AS first_order_revenue,
    sum(if(is_first_order, 0, revenue))::DOUBLE AS later_order_revenue
FROM (SELECT *, min(year_month) OVER (PARTITION BY customer_id) AS first_month FROM dated_sales)
GROUP BY year_month
