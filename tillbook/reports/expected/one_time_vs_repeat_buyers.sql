SELECT
    if(order_count = 1, 'One-time buyers', 'Repeat buyers') AS buyer_type,
    avg(total_revenue) AS avg_revenue,
    median(total_revenue::DECIMAL(20, 3))::DOUBLE AS median_revenue,
    count(*) AS customer_count
FROM active_customers
GROUP BY 1
