SELECT
    count(*) AS total_customers,
    count(*) FILTER (buys) AS active_customers,
    count(*) FILTER (order_count > 1) AS repeat_customers,
    {percent(active_customers; total_customers)} AS active_pct,
    {percent(repeat_customers; active_customers)} AS repeat_purchase_rate_pct,
    {ratio(sum(order_count); active_customers)} AS avg_orders_per_active_customer,
    {ratio(sum(total_revenue); active_customers)} AS avg_revenue_per_customer,
    (min(total_revenue) FILTER (buys))::DOUBLE AS min_revenue,
    (max(total_revenue) FILTER (buys))::DOUBLE AS max_revenue
FROM (SELECT *, order_count > 0 AS buys FROM customer_features)
