SELECT
    ['1. Under 5K', '2. 5K - 20K', '3. 20K - 50K', '4. 50K - 150K', '5. 150K+'][
        1 + len(list_filter([5000, 20000, 50000, 150000], lambda edge: edge <= total_revenue))
    ] AS revenue_bucket,
    count(*) AS customer_count,
    sum(total_revenue)::DOUBLE AS bucket_total_revenue
FROM active_customers
GROUP BY 1
