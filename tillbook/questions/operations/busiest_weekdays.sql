-- Which days of the week are the busiest?
SELECT *, ratio_of(revenue, orders) AS avg_order_value
FROM (
    SELECT day_of_week, count(*) AS orders, sum(revenue) AS revenue
    FROM sales
    WHERE day_of_week IS NOT NULL
    GROUP BY ALL
)
ORDER BY orders DESC, day_of_week
