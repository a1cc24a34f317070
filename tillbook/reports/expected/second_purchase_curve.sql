WITH waits AS (
    SELECT
        days[2] IS NOT NULL AS came_back,
        (coalesce(days[2], (SELECT max(order_date) FROM dated_sales)) - days[1])::INT AS wait_days
    FROM (SELECT list(order_date ORDER BY order_date) AS days FROM dated_sales GROUP BY customer_id)
),
counted AS (
    SELECT
        wait_days,
        (sum(count(*)) OVER (ORDER BY wait_days DESC))::BIGINT AS remaining,
        count(*) FILTER (came_back) AS converted,
        count(*) FILTER (NOT came_back) AS still_waiting
    FROM waits
    GROUP BY wait_days
)
SELECT *, 1 - product(1 - converted / remaining) OVER (ORDER BY wait_days) AS conversion_rate
FROM counted
