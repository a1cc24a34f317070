-- One row per customer with sales. Orders are summed before they meet the customers.
WITH totals AS (
    SELECT
        customer_id,
        count(*) AS order_count,
        sum(revenue)::DECIMAL(18, 2) AS total_revenue,
        max(order_date) AS last_order_date
    FROM sales
    GROUP BY ALL
)
SELECT customer_id, customer_name, city, state, order_count, total_revenue, last_order_date
FROM totals JOIN customers USING (customer_id)
