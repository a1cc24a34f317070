SELECT
    c.*,
    count(order_id) AS order_count,
    coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS total_revenue,
    coalesce(sum(profit), 0)::DECIMAL(18, 2) AS total_profit,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    avg(delivery_days) AS avg_delivery_days,
    coalesce({cents(sum(revenue); count(order_id))}, 0)::DECIMAL(18, 2) AS average_order_value,
    count(order_id) > 1 AS is_repeat_customer,
    coalesce(max(order_date) - min(order_date), 0)::INT AS customer_tenure_days
FROM clean_customers AS c LEFT JOIN sales USING (customer_id)
GROUP BY ALL
