-- What does a buying customer spend on average, at least and at most?
SELECT
    ratio_of(sum(total_revenue), count(*)) AS avg_revenue_per_customer,
    min(total_revenue) AS min_revenue,
    max(total_revenue) AS max_revenue
FROM customer_sales
