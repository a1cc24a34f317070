-- How many customers, and how much revenue, fall in each band of lifetime spend?
SELECT
    CASE
        WHEN total_revenue < 5000 THEN '1. Under 5K'
        WHEN total_revenue < 20000 THEN '2. 5K - 20K'
        WHEN total_revenue < 50000 THEN '3. 20K - 50K'
        WHEN total_revenue < 150000 THEN '4. 50K - 150K'
        ELSE '5. 150K+'
    END AS revenue_bucket,
    count(*) AS customer_count,
    sum(total_revenue) AS bucket_total_revenue
FROM customer_sales
GROUP BY ALL
ORDER BY revenue_bucket
