SELECT
    customer_id,
    (max(last_order_date) OVER () - last_order_date + 1)::INT AS recency,
    order_count AS frequency,
    total_revenue AS monetary
FROM customer_features
WHERE last_order_date IS NOT NULL
