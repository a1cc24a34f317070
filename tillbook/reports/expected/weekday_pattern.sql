SELECT
    day_of_week,
    count(*) AS orders,
    sum(revenue)::DOUBLE AS revenue,
    {ratio(sum(revenue); count(*))} AS avg_order_value
FROM dated_sales
GROUP BY day_of_week
