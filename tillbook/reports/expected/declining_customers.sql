SELECT
    customer_id,
    order_id,
    order_date,
    revenue,
    lag(revenue) OVER history AS prev_order_revenue
FROM dated_sales
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
QUALIFY lead(order_id) OVER history IS NULL AND revenue < prev_order_revenue
ORDER BY prev_order_revenue - revenue DESC, customer_id
LIMIT 20
