SELECT
    if(grouping(state) = 1, '(all)', coalesce(state, '(none)')) AS state,
    if(grouping(city) = 1, '(all)', coalesce(city, '(none)')) AS city,
    sum(revenue)::DOUBLE AS revenue,
    sum(profit)::DOUBLE AS profit,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    avg(revenue) AS average_order_value,
    sum(profit) / nullif(sum(revenue), 0) AS profit_margin
FROM sales
GROUP BY CUBE (state, city)
HAVING count(*) > 0
