-- How many customers are registered, buy, and buy again?
SELECT (SELECT count(*) FROM customers) AS total_customers, *
FROM (
    SELECT
        count(*) AS active_customers,
        count_if(order_count > 1) AS repeat_customers,
        percent_of(count_if(order_count > 1), count(*)) AS repeat_purchase_rate_pct,
        ratio_of(sum(order_count), count(*)) AS avg_orders_per_active_customer
    FROM customer_sales
)
