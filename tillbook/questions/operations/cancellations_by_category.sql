-- How many cancelled lines does each category have per hundred orders that hold it?
-- `cancelled_orders` has always counted lines, so the rate can exceed 100.
WITH baskets AS (
    SELECT order_id, category, count(*) AS lines FROM order_items GROUP BY ALL
),
categories AS (
    SELECT
        category,
        count(*) AS total_orders,
        sum(if(order_status = 'Cancelled', lines, 0)) AS cancelled_orders
    FROM baskets JOIN orders USING (order_id)
    GROUP BY ALL
)
SELECT *, percent_of(cancelled_orders, total_orders) AS cancellation_rate_pct
FROM categories
ORDER BY cancellation_rate_pct DESC, category
