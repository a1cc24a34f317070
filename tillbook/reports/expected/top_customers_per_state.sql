SELECT
    customer_id,
    customer_name,
    state,
    total_revenue AS lifetime_revenue,
    rank() OVER (PARTITION BY state ORDER BY total_revenue DESC)::INT AS rank_within_state
FROM active_customers
QUALIFY rank_within_state <= 3
