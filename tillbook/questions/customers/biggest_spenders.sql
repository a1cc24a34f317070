-- Who are the 20 biggest spenders?
-- A rank only looks upward, so it is taken after the cut.
SELECT
    customer_id,
    customer_name,
    city,
    state,
    total_revenue AS lifetime_revenue,
    order_count,
    rank() OVER by_spend AS revenue_rank,
    dense_rank() OVER by_spend AS revenue_dense_rank,
    row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS revenue_row_number
FROM (SELECT * FROM customer_sales ORDER BY total_revenue DESC, customer_id LIMIT 20)
WINDOW by_spend AS (ORDER BY total_revenue DESC)
ORDER BY revenue_row_number
