SELECT
    customer_id,
    customer_name,
    city,
    state,
    total_revenue AS lifetime_revenue,
    order_count,
    average_order_value,
    rank() OVER (ORDER BY total_revenue DESC)::INT AS revenue_rank,
    dense_rank() OVER (ORDER BY total_revenue DESC)::INT AS revenue_dense_rank,
    row_number() OVER (ORDER BY total_revenue DESC, customer_id)::INT AS revenue_row_number
FROM active_customers
QUALIFY revenue_row_number <= 20
