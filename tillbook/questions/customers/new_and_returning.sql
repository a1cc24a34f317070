-- How much of each month's revenue comes from customers in their first month?
-- The window sees a customer's months, never their single orders.
WITH customer_months AS (
    SELECT
        year_month,
        sum(revenue) AS spend,
        year_month = min(year_month) OVER (PARTITION BY customer_id) AS is_new
    FROM sales
    WHERE year_month IS NOT NULL
    GROUP BY customer_id, year_month
)
SELECT
    year_month,
    sum(if(is_new, spend, 0)) AS new_customer_revenue,
    sum(if(is_new, 0, spend)) AS returning_customer_revenue
FROM customer_months
GROUP BY ALL
ORDER BY year_month
