-- Which 20 customers' latest order fell furthest below the one before?
-- Spark cuts each customer down to two orders before the shuffle.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS back
    FROM sales
    WHERE order_date IS NOT NULL
),
last_two AS (
    SELECT
        customer_id,
        min_by(order_id, back) AS order_id,
        max(order_date) AS order_date,
        min_by(revenue, back) AS revenue,
        max(revenue) FILTER (WHERE back = 2) AS prev_order_revenue
    FROM numbered
    WHERE back <= 2
    GROUP BY customer_id
)
SELECT *
FROM last_two
WHERE revenue < prev_order_revenue
ORDER BY prev_order_revenue - revenue DESC, customer_id
LIMIT 20
