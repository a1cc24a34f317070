-- What does each state buy?
-- A customer lives in one state, so counting customers needs no DISTINCT.
SELECT *, ratio_of(revenue, orders) AS avg_order_value
FROM (
    SELECT state, count(*) AS customers, sum(order_count) AS orders, sum(total_revenue) AS revenue
    FROM customer_sales
    GROUP BY ALL
)
ORDER BY revenue DESC, state
